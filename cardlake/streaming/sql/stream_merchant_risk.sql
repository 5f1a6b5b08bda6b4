-- uses: typed_messages
WITH steps AS (
    SELECT *, count(*) OVER so_far >= 5 AND sum(is_fraud) OVER so_far * 5 >= count(*) OVER so_far
              AS risky
    FROM typed_messages
    WHERE merchant_name <> ''
    WINDOW so_far AS (PARTITION BY merchant_name ORDER BY arrival_no)
)
SELECT merchant_name, count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud,
       avg(is_fraud) AS fraud_rate, arg_max(risky, arrival_no) AS is_risky,
       min(ingest_ts) FILTER (risky) AS first_risky_at
FROM steps
GROUP BY 1
