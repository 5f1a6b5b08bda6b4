-- uses: typed_transactions
SELECT *, amount_usd::DECIMAL(24, 2) * exchange_rate AS amount_vnd
FROM typed_transactions
WHERE origin = 'lake'
