-- uses: typed_export
SELECT * FROM typed_export
QUALIFY row_number() OVER (
    PARTITION BY user_id, card_id, date_text, time_text, amount_usd, merchant_name
    ORDER BY is_fraud DESC, year_text, month_text, day_text, merchant_city, merchant_state, zip,
             fraud_label, use_chip, mcc, errors
) = 1
