-- uses: typed_messages
SELECT tx.log_partition, tx.log_offset, user_id, card_id, tx.ingest_ts,
       tx.amount_usd::DOUBLE AS amount_usd, tx.is_fraud, max(report.ingest_ts) AS reported_at
FROM typed_messages tx JOIN typed_messages report USING (user_id, card_id)
WHERE user_id <> '' AND card_id <> '' AND report.is_fraud = 1
  AND report.arrival_no < tx.arrival_no AND report.ingest_ts >= tx.ingest_ts - INTERVAL 24 HOUR
GROUP BY ALL
