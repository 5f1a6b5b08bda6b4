-- uses: refresh_serving
SELECT * EXCLUDE (event_ts, event_day, hour_of_day) FROM refresh_serving
