-- uses: distinct_lake
SELECT DISTINCT user_id, card_id, event_ts,
       count(*) OVER (card RANGE INTERVAL 59 MINUTE PRECEDING) AS n_1h,
       count(*) OVER (card RANGE INTERVAL 1439 MINUTE PRECEDING) AS n_24h,
       coalesce(sum(amount_usd) OVER (card RANGE INTERVAL 1439 MINUTE PRECEDING), 0)::DOUBLE
           AS usd_24h,
       date_diff('minute', max(event_ts) OVER (
           card RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
       ), event_ts) AS minutes_since_last
FROM distinct_lake
WHERE user_id <> '' AND card_id <> '' AND event_ts IS NOT NULL
WINDOW card AS (PARTITION BY user_id, card_id ORDER BY event_ts)
