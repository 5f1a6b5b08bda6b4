-- uses: typed_lake
WITH tx AS (SELECT * FROM typed_lake WHERE event_ts IS NOT NULL)
SELECT hour(event_ts)::INTEGER AS hour_of_day, count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud,
       avg(is_fraud) AS fraud_rate,
       avg(is_fraud) / (SELECT nullif(avg(is_fraud), 0) FROM tx) AS lift
FROM tx
GROUP BY 1
