-- uses: typed_lake
WITH tx AS (
    SELECT *, coalesce(strftime(event_ts, '%Y-%m'), 'undated') AS month,
           CASE WHEN is_fraud = 1 THEN amount_usd END AS loss
    FROM typed_lake
)
SELECT coalesce(month, 'all') AS period_text, count(*) FILTER (is_fraud = 1) AS n_fraud,
       coalesce(sum(loss), 0)::DOUBLE AS fraud_usd,
       coalesce(sum(amount_vnd) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_vnd,
       avg(loss) AS mean_fraud_usd, max(loss)::DOUBLE AS max_fraud_usd,
       fraud_usd / nullif(sum(amount_usd), 0) AS loss_share
FROM tx
GROUP BY ROLLUP (month)
