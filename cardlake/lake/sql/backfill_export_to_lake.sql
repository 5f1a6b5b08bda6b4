-- uses: distinct_export, dollar_quotes
SELECT user_id, card_id, date_text, time_text, amount_usd::DOUBLE AS amount_usd, merchant_name,
       event_ts, merchant_city, merchant_state, zip, fraud_label, is_fraud,
       coalesce(rate, 25000)::DOUBLE AS exchange_rate, rate_offset,
       (amount_usd::DECIMAL(24, 2) * coalesce(rate, 25000))::DOUBLE AS amount_vnd
FROM distinct_export ASOF LEFT JOIN dollar_quotes ON event_ts >= quoted_at
