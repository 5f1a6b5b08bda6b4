-- uses: typed_lake
SELECT row_number() OVER (
           ORDER BY coalesce(sum(amount_usd), 0) DESC, merchant_state, merchant_city
       )::INTEGER AS rank_no,
       merchant_state, merchant_city, count(*) AS n_tx,
       coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd,
       coalesce(sum(amount_vnd), 0)::DOUBLE AS total_vnd
FROM typed_lake
GROUP BY merchant_state, merchant_city
QUALIFY rank_no <= 10
