-- uses: typed_lake
SELECT user_id, card_id, date_text, time_text, amount_usd::DOUBLE AS amount_usd, merchant_name,
       merchant_city, merchant_state, zip, event_ts, hour(event_ts)::INTEGER AS hour_of_day,
       is_fraud, exchange_rate::DOUBLE AS exchange_rate, amount_vnd::DOUBLE AS amount_vnd
FROM typed_lake
