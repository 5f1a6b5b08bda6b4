-- uses: typed_lake
WITH uses AS (
    SELECT *, min(event_ts) FILTER (is_fraud = 1) OVER (PARTITION BY user_id, card_id) AS hit_at,
           event_ts < hit_at AND event_ts >= hit_at - INTERVAL 30 DAY AS exposing
    FROM typed_lake
    WHERE user_id <> '' AND card_id <> '' AND event_ts IS NOT NULL
)
SELECT merchant_name, count(DISTINCT (user_id, card_id)) AS n_cards,
       count(DISTINCT (user_id, card_id)) FILTER (exposing) AS n_exposed,
       n_exposed / n_cards AS exposed_share,
       min(event_ts) FILTER (exposing) AS first_visit, max(event_ts) FILTER (exposing) AS last_visit
FROM uses
WHERE merchant_name <> ''
GROUP BY 1
HAVING n_exposed >= 3
