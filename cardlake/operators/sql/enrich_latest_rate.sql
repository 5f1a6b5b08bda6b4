-- uses: typed_export, latest_dollar_rate
SELECT row_id, amount_usd::DOUBLE AS amount_usd, rate::DOUBLE AS exchange_rate,
       (amount_usd::DECIMAL(24, 2) * rate)::DOUBLE AS amount_vnd
FROM (SELECT *, (SELECT rate FROM latest_dollar_rate) AS rate FROM typed_export)
