-- uses: typed_messages
SELECT date_trunc('hour', event_ts) AS hour_start, merchant_state, count(*) AS n_tx,
       sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
       coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd
FROM typed_messages
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
