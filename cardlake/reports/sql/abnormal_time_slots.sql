-- uses: typed_lake
WITH slots AS (
    SELECT slot::INTEGER AS hour_of_day, count(event_ts) AS n_tx
    FROM range(24) hours(slot) LEFT JOIN typed_lake ON hour(event_ts) = slot
    GROUP BY slot
), scored AS (
    SELECT *, (n_tx - avg(n_tx) OVER ()) / nullif(stddev_pop(n_tx) OVER (), 0) AS z_score FROM slots
)
SELECT *, if(z_score > 0, 'high', 'low') AS direction FROM scored WHERE abs(z_score) >= 1.5
