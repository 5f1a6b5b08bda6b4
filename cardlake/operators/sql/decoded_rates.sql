WITH texts AS (
    SELECT *, try(decode(payload)) AS text FROM rate_messages
), fields AS (
    SELECT *,
           CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS body,
           coalesce(NOT list_contains(json_keys(body), 'rate'), false) AS defaulted,
           CASE WHEN defaulted THEN '25000' ELSE trim(body ->> '/rate', ' ') END AS digits,
           body ->> '/timestamp' AS stamp
    FROM texts
)
SELECT log_offset, make_timestamp(epoch_us(ingest_ts)) AS ingest_ts,
       body ->> '/currency' AS currency,
       CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            THEN try_cast(digits AS DECIMAL(12, 4)) END AS rate,
       CASE WHEN regexp_full_match(stamp,
                                   '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?')
            THEN try_cast(stamp AS TIMESTAMP) END AS quoted_at,
       defaulted
FROM fields
