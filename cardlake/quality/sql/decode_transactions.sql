-- uses: decoded_messages
SELECT * EXCLUDE (ingest_ts) FROM decoded_messages
