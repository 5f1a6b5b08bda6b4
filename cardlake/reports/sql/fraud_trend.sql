-- uses: typed_lake
WITH periods AS (
    SELECT grain, date_trunc(grain, event_ts)::DATE AS period_start, count(*) AS n_tx,
           sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
           coalesce(sum(amount_vnd) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_vnd
    FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM typed_lake)
    WHERE event_ts IS NOT NULL
    GROUP BY 1, 2
)
SELECT *,
       fraud_rate - lag(fraud_rate) OVER (PARTITION BY grain ORDER BY period_start) AS rate_change
FROM periods
