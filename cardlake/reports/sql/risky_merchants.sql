-- uses: typed_lake
SELECT row_number() OVER (ORDER BY avg(is_fraud) DESC, merchant_name)::INTEGER AS rank_no,
       merchant_name, count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud,
       avg(is_fraud) AS fraud_rate,
       coalesce(sum(amount_usd) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_usd
FROM typed_lake
WHERE merchant_name <> ''
GROUP BY merchant_name
HAVING count(*) >= 5
QUALIFY rank_no <= 20
