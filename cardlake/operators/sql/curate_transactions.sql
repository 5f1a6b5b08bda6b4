-- uses: typed_export
SELECT row_id, user_id, card_id, date_text, time_text, year_text, month_text, day_text,
       merchant_name, merchant_city, merchant_state, zip, amount_usd::DOUBLE AS amount_usd,
       fraud_label, is_fraud
FROM typed_export
