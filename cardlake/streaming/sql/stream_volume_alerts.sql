-- uses: typed_messages
WITH hours AS (
    SELECT merchant_state, date_trunc('hour', ingest_ts) AS hour_start, count(*) AS n_tx
    FROM typed_messages
    GROUP BY 1, 2
)
SELECT *, coalesce(sum(n_tx) OVER (
              PARTITION BY merchant_state ORDER BY hour_start
              RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING
          ), 0) / 168 AS baseline
FROM hours
WHERE merchant_state <> ''
QUALIFY n_tx >= 3 AND n_tx > 4 * baseline
    AND hour_start >= (SELECT min(hour_start) FROM hours) + INTERVAL 168 HOUR
