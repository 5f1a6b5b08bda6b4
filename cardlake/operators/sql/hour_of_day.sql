-- uses: export_features
SELECT row_id, time_text, hour_of_day FROM export_features
