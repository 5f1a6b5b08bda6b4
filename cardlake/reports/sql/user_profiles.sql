-- uses: distinct_export
WITH tx AS (
    SELECT *, coalesce(errors <> '', false)::INTEGER AS is_error,
           count(*) OVER (PARTITION BY user_id, merchant_name) AS n_visits
    FROM distinct_export
    WHERE user_id <> ''
)
SELECT user_id, count(*) AS n_tx, count(DISTINCT nullif(card_id, '')) AS n_cards,
       count(DISTINCT nullif(merchant_name, '')) AS n_merchants,
       first(merchant_name ORDER BY n_visits DESC, merchant_name) FILTER (merchant_name <> '')
           AS top_merchant,
       coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd,
       list(amount_usd ORDER BY amount_usd)[(count(amount_usd) + 1) // 2]::DOUBLE AS median_usd,
       avg(is_error) AS error_rate, avg(is_fraud) AS fraud_rate,
       error_rate > (SELECT avg(is_error) FROM tx) AS high_errors,
       fraud_rate > (SELECT avg(is_fraud) FROM tx) AS high_fraud
FROM tx
GROUP BY user_id
