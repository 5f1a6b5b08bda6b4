-- uses: typed_lake
SELECT hour(event_ts)::INTEGER AS hour_of_day, count(*) AS n_tx,
       count(*) / sum(count(*)) OVER () AS tx_share,
       coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd,
       coalesce(sum(amount_vnd), 0)::DOUBLE AS total_vnd
FROM typed_lake
WHERE event_ts IS NOT NULL
GROUP BY 1
