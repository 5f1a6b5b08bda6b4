-- uses: typed_export
SELECT row_id, year_text, month_text, day_text, time_text, event_ts FROM typed_export
