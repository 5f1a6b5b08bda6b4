-- uses: typed_messages
SELECT log_partition, log_offset, date_text, amount_usd::DOUBLE AS amount_usd, is_fraud
FROM typed_messages
