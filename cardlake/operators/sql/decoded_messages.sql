WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM tx_messages
), objects AS (
    SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body FROM texts
)
SELECT log_partition, log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
       CASE WHEN body IS NOT NULL THEN 'ok'
            WHEN octet_length(payload) > 0 THEN 'malformed'
            ELSE 'empty' END AS decode_status,
       body ->> '/User' AS user_id,
       body ->> '/Card' AS card_id,
       body ->> '/Year' AS year_text,
       body ->> '/Month' AS month_text,
       body ->> '/Day' AS day_text,
       body ->> '/Time' AS time_text,
       body ->> '/Amount' AS amount_text,
       body ->> '/Use Chip' AS use_chip,
       body ->> '/Merchant Name' AS merchant_name,
       body ->> '/Merchant City' AS merchant_city,
       body ->> '/Merchant State' AS merchant_state,
       body ->> '/Zip' AS zip,
       body ->> '/MCC' AS mcc,
       body ->> '/Errors?' AS errors,
       body ->> '/Is Fraud?' AS fraud_label
FROM objects
