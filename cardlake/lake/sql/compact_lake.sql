-- uses: typed_lake
SELECT event_day, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_fraud,
       count(DISTINCT nullif(merchant_name, '')) AS n_merchants,
       coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd,
       ceil(count(*) / 2000000)::BIGINT AS n_files
FROM typed_lake
GROUP BY 1
