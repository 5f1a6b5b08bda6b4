-- uses: typed_export
SELECT row_id, year_text, month_text, day_text, date_text FROM typed_export
