-- uses: typed_lake
WITH merchants AS (
    SELECT merchant_state, merchant_name, count(*) AS n_tx, coalesce(sum(amount_usd), 0) AS usd
    FROM typed_lake
    WHERE merchant_name <> ''
    GROUP BY 1, 2
)
SELECT merchant_state, merchant_name, n_tx, usd::DOUBLE AS total_usd,
       row_number() OVER (PARTITION BY merchant_state ORDER BY n_tx DESC, merchant_name)
           AS count_rank,
       row_number() OVER (PARTITION BY merchant_state ORDER BY usd DESC, merchant_name)
           AS value_rank,
       n_tx / sum(n_tx) OVER (PARTITION BY merchant_state) AS tx_share
FROM merchants
QUALIFY count_rank <= 5 OR value_rank <= 5
