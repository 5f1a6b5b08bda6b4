-- uses: decoded_messages
WITH raw AS (
    SELECT 'export' AS origin, * FROM card_transactions
    UNION ALL BY NAME
    SELECT 'topic' AS origin, * FROM decoded_messages
), with_amounts AS (
    SELECT *, trim(replace(amount_text, '$', ''), ' ') AS digits,
           CASE WHEN regexp_full_match(digits, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN try_cast(digits AS DECIMAL(18, 2)) END AS amount_usd
    FROM raw
    UNION ALL BY NAME
    SELECT 'lake' AS origin, * REPLACE (make_timestamp(epoch_us(written_at)) AS written_at)
    FROM lake_rows
)
SELECT *,
       day_text || '/' || month_text || '/' || year_text AS date_text,
       coalesce(fraud_label = 'Yes', false)::INTEGER AS is_fraud,
       CASE WHEN regexp_full_match(year_text, '[1-9][0-9]{3}')
             AND regexp_full_match(month_text, '[0-9]{1,2}')
             AND regexp_full_match(day_text, '[0-9]{1,2}')
            THEN try_cast(year_text || '-' || month_text || '-' || day_text AS DATE)
       END AS real_date,
       CASE WHEN regexp_full_match(time_text, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
            THEN try_cast(time_text || ':00' AS TIME) END AS clock_time,
       real_date + clock_time AS event_ts,
       event_ts::DATE AS event_day
FROM with_amounts
