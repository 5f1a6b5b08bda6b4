SELECT log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
       decode(msg_key) AS msg_key, md5(payload) AS payload_md5
FROM rate_messages
