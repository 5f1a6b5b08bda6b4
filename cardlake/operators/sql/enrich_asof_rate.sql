-- uses: typed_export, dollar_quotes
SELECT row_id, amount_usd::DOUBLE AS amount_usd, coalesce(rate, 25000)::DOUBLE AS exchange_rate,
       (amount_usd::DECIMAL(24, 2) * coalesce(rate, 25000))::DOUBLE AS amount_vnd,
       event_ts, rate_offset
FROM typed_export ASOF LEFT JOIN dollar_quotes ON event_ts >= quoted_at
