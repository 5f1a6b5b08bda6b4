-- uses: typed_lake
WITH ranked AS (
    SELECT *, count(*) OVER (ORDER BY amount_usd) AS n_up_to, count(*) OVER () AS n_all
    FROM typed_lake
    WHERE amount_usd > 0
)
SELECT merchant_state, merchant_city,
       ['night', 'morning', 'afternoon', 'evening'][hour(event_ts) // 6 + 1] AS time_of_day,
       count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud, sum(amount_usd)::DOUBLE AS total_usd,
       (min(min(amount_usd)) OVER ())::DOUBLE AS threshold_usd
FROM ranked
WHERE n_up_to * 100 >= n_all * 99
GROUP BY 1, 2, 3
