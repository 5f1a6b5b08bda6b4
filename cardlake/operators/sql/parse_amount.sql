-- uses: typed_export
SELECT row_id, amount_text, amount_usd::DOUBLE AS amount_usd FROM typed_export
