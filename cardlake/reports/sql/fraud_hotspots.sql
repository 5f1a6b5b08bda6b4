-- uses: distinct_lake
WITH members AS (
    SELECT 'city' AS hotspot_type, merchant_state, merchant_city AS hotspot_name, is_fraud
    FROM distinct_lake
    UNION ALL
    SELECT 'merchant', NULL, merchant_name, is_fraud FROM distinct_lake
), rated AS (
    SELECT hotspot_type, merchant_state, hotspot_name, count(*) AS n_tx,
           sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
           (SELECT avg(is_fraud) FROM distinct_lake) AS p
    FROM members
    WHERE hotspot_name <> ''
    GROUP BY 1, 2, 3
)
SELECT * EXCLUDE (p), (fraud_rate - p) / nullif(sqrt(p * (1 - p) / n_tx), 0) AS z_score
FROM rated
WHERE n_tx >= 20 AND z_score >= 3
