-- uses: typed_transactions
SELECT * EXCLUDE (exchange_rate) FROM typed_transactions WHERE origin = 'export'
