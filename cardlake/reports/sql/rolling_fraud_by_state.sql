-- uses: typed_lake
WITH daily AS (
    SELECT merchant_state AS state, event_day AS day, count(*) AS n, sum(is_fraud) AS frauds
    FROM typed_lake
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT state AS merchant_state,
           unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS event_day
    FROM daily
    GROUP BY state
)
SELECT merchant_state, event_day,
       coalesce(sum(n) FILTER (event_day - day < 7), 0)::BIGINT AS n_tx_7d,
       coalesce(sum(frauds) FILTER (event_day - day < 7), 0)::BIGINT AS n_fraud_7d,
       n_fraud_7d / nullif(n_tx_7d, 0) AS rate_7d,
       sum(frauds) FILTER (event_day - day >= 7) / sum(n) FILTER (event_day - day >= 7)
           AS baseline_rate
FROM calendar
LEFT JOIN daily ON state IS NOT DISTINCT FROM merchant_state
               AND day BETWEEN event_day - 34 AND event_day
GROUP BY 1, 2
