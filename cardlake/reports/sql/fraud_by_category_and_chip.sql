-- uses: distinct_export
SELECT ['both', 'mcc', 'chip', 'all'][grouping(mcc, use_chip) + 1] AS breakdown, mcc, use_chip,
       count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
       coalesce(sum(amount_usd) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_usd
FROM distinct_export
GROUP BY CUBE (mcc, use_chip)
HAVING count(*) > 0
