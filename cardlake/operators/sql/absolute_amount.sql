-- uses: export_features
SELECT row_id, amount_text, amount_abs::DOUBLE AS amount_abs FROM export_features
