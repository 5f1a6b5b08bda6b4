-- uses: typed_lake
WITH days AS (
    SELECT unnest(generate_series(min(event_day), max(event_day), INTERVAL 1 DAY)) AS day
    FROM typed_lake
), day_counts AS (
    SELECT isodow(day) >= 6 AS is_weekend, count(*) AS n_days FROM days GROUP BY 1
)
SELECT if(is_weekend, 'weekend', 'weekday') AS day_type, hour(event_ts)::INTEGER AS hour_of_day,
       count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
       count(*) / any_value(n_days) AS tx_per_day, avg(amount_usd) AS mean_usd
FROM typed_lake JOIN day_counts ON is_weekend = (isodow(event_day) >= 6)
GROUP BY 1, 2
