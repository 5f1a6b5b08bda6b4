-- uses: typed_messages
WITH delays AS (
    SELECT ingest_ts::DATE AS arrival_day, event_day,
           floor((epoch_us(ingest_ts) - epoch_us(event_ts)) / 1000000)::BIGINT AS delay
    FROM typed_messages
)
SELECT arrival_day, count(*) AS n_messages, count(*) - count(delay) AS n_undated,
       count(*) FILTER (delay < 0) AS n_early, count(*) FILTER (delay > 3600) AS n_late,
       list(delay ORDER BY delay)[(count(delay) * 95 + 99) // 100] AS p95_delay_s,
       max(delay) AS max_delay_s,
       count(DISTINCT event_day) FILTER (event_day < arrival_day) AS n_days_reopened
FROM delays
GROUP BY 1
