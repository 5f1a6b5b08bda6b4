-- uses: typed_transactions
WITH blanked AS (
    SELECT origin, ingest_ts, log_partition, log_offset, amount_usd, exchange_rate, is_fraud,
           event_day,
           nullif(COLUMNS('(user|card)_id|(year|month|day|time)_text|merchant_|zip|label'), '')
    FROM typed_transactions
    WHERE origin = 'lake' OR decode_status = 'ok'
)
SELECT *, day_text || '/' || month_text || '/' || year_text AS date_text FROM blanked
