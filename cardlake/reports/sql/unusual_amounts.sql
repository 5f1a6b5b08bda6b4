-- uses: distinct_lake
SELECT user_id, card_id, date_text, time_text, amount_usd::DOUBLE AS amount_usd, merchant_name,
       is_fraud, count(*) OVER earlier AS n_prior, avg(amount_usd) OVER earlier AS prior_mean,
       (amount_usd - prior_mean) / nullif(stddev_pop(amount_usd) OVER earlier, 0) AS z_score
FROM distinct_lake
WHERE user_id <> '' AND event_ts IS NOT NULL AND amount_usd > 0
WINDOW earlier AS (
    PARTITION BY user_id ORDER BY event_ts
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MINUTE PRECEDING
)
QUALIFY n_prior >= 10 AND z_score > 3
