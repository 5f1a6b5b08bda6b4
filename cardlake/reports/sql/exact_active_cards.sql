-- uses: typed_lake
WITH tx AS (
    SELECT event_day AS day, nullif(merchant_name, '') AS merchant,
           CASE WHEN user_id <> '' AND card_id <> '' THEN [user_id, card_id] END AS card
    FROM typed_lake
)
SELECT event_day, count(*) FILTER (day = event_day) AS n_tx,
       count(DISTINCT card) FILTER (day = event_day) AS cards_1d,
       count(DISTINCT card) AS cards_30d, count(DISTINCT merchant) AS merchants_30d
FROM (SELECT DISTINCT day AS event_day FROM tx) JOIN tx ON day BETWEEN event_day - 29 AND event_day
GROUP BY 1
