-- uses: distinct_export
SELECT user_id, card_id, year_text, month_text, day_text, time_text, use_chip, merchant_name,
       merchant_city, merchant_state, zip, mcc, errors, fraud_label, date_text,
       amount_usd::DOUBLE AS amount_usd, is_fraud
FROM distinct_export
