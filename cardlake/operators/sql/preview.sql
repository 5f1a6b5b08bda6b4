-- uses: curate_transactions, enrich_latest_rate
SELECT tx.* EXCLUDE (row_id), exchange_rate, amount_vnd
FROM curate_transactions tx JOIN enrich_latest_rate USING (row_id)
ORDER BY user_id, card_id, date_text, time_text, tx.amount_usd, merchant_name, year_text,
         month_text, day_text, merchant_city, merchant_state, zip, fraud_label
LIMIT 5
