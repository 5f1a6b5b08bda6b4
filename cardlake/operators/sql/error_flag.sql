-- uses: export_features
SELECT row_id, errors, is_error FROM export_features
