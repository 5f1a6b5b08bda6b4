-- uses: typed_lake
SELECT event_day, merchant_state, count(*) AS n_tx, count(DISTINCT nullif(user_id, '')) AS n_users,
       sum(is_fraud)::BIGINT AS n_fraud, coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd
FROM typed_lake
WHERE event_day BETWEEN DATE '2023-12-24' AND DATE '2024-01-06'
GROUP BY 1, 2
