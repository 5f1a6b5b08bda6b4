-- uses: distinct_lake
WITH paused AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM distinct_lake
    WHERE user_id <> '' AND event_ts IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_ts) AS stretch
    FROM paused
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_tx,
       sum(is_fraud)::BIGINT AS n_fraud, coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd
FROM numbered
GROUP BY user_id, stretch
