-- uses: export_features
SELECT row_id, use_chip, chip FROM export_features
