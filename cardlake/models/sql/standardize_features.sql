-- uses: export_features
WITH usable AS (
    SELECT row_id, amount_abs AS z_amount, hour_of_day AS z_hour, chip AS z_chip,
           is_error AS z_error
    FROM export_features
    WHERE amount_abs IS NOT NULL AND hour_of_day IS NOT NULL
)
SELECT row_id,
       coalesce((COLUMNS('z_.*') - avg(COLUMNS('z_.*')) OVER ())
                / nullif(stddev_pop(COLUMNS('z_.*')) OVER (), 0), 0)
FROM usable
