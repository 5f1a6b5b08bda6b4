-- uses: typed_lake
SELECT event_day, merchant_state, count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud,
       coalesce(sum(amount_vnd), 0)::DOUBLE AS total_vnd,
       count(DISTINCT date_trunc('month', written_at)) AS n_loads,
       max(written_at) AS last_written_at
FROM typed_lake
WHERE event_ts IS NOT NULL
GROUP BY 1, 2
