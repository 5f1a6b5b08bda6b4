-- uses: typed_lake
WITH tx AS (
    SELECT date_trunc('hour', event_ts) AS slot FROM typed_lake
), hours AS (
    SELECT unnest(generate_series(min(slot), max(slot), INTERVAL 1 HOUR)) AS hour_start FROM tx
), slots AS (
    SELECT hour_start, count(slot) AS n_tx FROM hours LEFT JOIN tx ON slot = hour_start GROUP BY 1
), scored AS (
    SELECT *, (n_tx - avg(n_tx) OVER ()) / nullif(stddev_pop(n_tx) OVER (), 0) AS z_score FROM slots
)
SELECT *, if(z_score > 0, 'high', 'low') AS direction FROM scored WHERE abs(z_score) >= 1.5
