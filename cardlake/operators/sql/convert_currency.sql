-- uses: typed_export
SELECT row_id, amount_usd::DOUBLE AS amount_usd, 25000::DOUBLE AS exchange_rate,
       (amount_usd::DECIMAL(24, 2) * 25000)::DOUBLE AS amount_vnd
FROM typed_export
