-- uses: typed_lake
SELECT user_id, card_id, date_text, time_text, year_text, month_text, day_text, merchant_name,
       merchant_city, merchant_state, zip, amount_usd::DOUBLE AS amount_usd, fraud_label, is_fraud,
       exchange_rate::DOUBLE AS exchange_rate, amount_vnd::DOUBLE AS amount_vnd,
       event_ts, event_day, hour(event_ts)::INTEGER AS hour_of_day
FROM typed_lake
