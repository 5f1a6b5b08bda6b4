-- uses: typed_lake
SELECT CASE grouping(merchant_state, merchant_city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            ELSE 'all' END AS geo_level,
       merchant_state, merchant_city, count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud,
       avg(is_fraud) AS fraud_rate
FROM typed_lake
GROUP BY ROLLUP (merchant_state, merchant_city)
HAVING count(*) > 0
