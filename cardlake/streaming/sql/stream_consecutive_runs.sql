-- uses: typed_messages
WITH keys AS (
    SELECT user_id, event_ts, amount_usd, max(is_fraud) AS is_fraud
    FROM typed_messages
    WHERE user_id <> ''
      AND event_ts BETWEEN ingest_ts - INTERVAL 24 HOUR AND ingest_ts + INTERVAL 24 HOUR
    GROUP BY user_id, card_id, date_text, time_text, amount_usd, merchant_name, event_ts
), paused AS (
    SELECT *, event_ts - lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) AS pause
    FROM keys
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 60 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY event_ts) AS stretch
    FROM paused
)
SELECT user_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_tx,
       sum(is_fraud)::BIGINT AS n_fraud, coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd
FROM numbered
GROUP BY user_id, stretch
HAVING count(*) >= 3
