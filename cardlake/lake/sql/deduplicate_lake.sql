-- uses: typed_lake
SELECT user_id, card_id, date_text, time_text, amount_usd::DOUBLE AS amount_usd, merchant_name,
       merchant_city, merchant_state, zip, fraud_label, exchange_rate::DOUBLE AS exchange_rate,
       count(*) OVER copies AS n_copies, count(DISTINCT batch_id) OVER copies AS n_batches
FROM typed_lake
WINDOW copies AS (PARTITION BY user_id, card_id, date_text, time_text, amount_usd, merchant_name)
QUALIFY row_number() OVER (
    copies ORDER BY is_fraud DESC, year_text, month_text, day_text, merchant_city, merchant_state,
                    zip, fraud_label, exchange_rate
) = 1
