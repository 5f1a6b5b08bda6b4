-- uses: typed_transactions
SELECT * EXCLUDE (exchange_rate),
       row_number() OVER (ORDER BY ingest_ts, log_partition, log_offset) AS arrival_no
FROM typed_transactions
WHERE origin = 'topic'
