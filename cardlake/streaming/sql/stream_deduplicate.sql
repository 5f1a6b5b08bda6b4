-- uses: typed_messages
SELECT log_partition, log_offset, ingest_ts, user_id, card_id, date_text, time_text,
       amount_usd::DOUBLE AS amount_usd, merchant_name, is_fraud
FROM typed_messages
WHERE decode_status = 'ok'
QUALIFY coalesce(ingest_ts - INTERVAL 1 HOUR > lag(ingest_ts) OVER (
    PARTITION BY user_id, card_id, date_text, time_text, amount_usd, merchant_name
    ORDER BY arrival_no
), true)
