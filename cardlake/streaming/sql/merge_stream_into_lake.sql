-- uses: history_and_stream, latest_dollar_rate
WITH merged AS (
    SELECT user_id, card_id, date_text, time_text, amount_usd, merchant_name,
           first({'city': merchant_city, 'label': fraud_label, 'rate': exchange_rate}
                 ORDER BY is_fraud DESC, year_text, month_text, day_text, merchant_city,
                          merchant_state, zip, fraud_label, exchange_rate)
               FILTER (origin = 'lake') AS old,
           last({'city': merchant_city, 'label': fraud_label}
                ORDER BY ingest_ts, log_partition, log_offset) FILTER (origin = 'topic') AS new
    FROM history_and_stream
    GROUP BY ALL
)
SELECT user_id, card_id, date_text, time_text, amount_usd::DOUBLE AS amount_usd, merchant_name,
       if(old IS NULL, new.city, old.city) AS merchant_city,
       if(new IS NULL, old.label, new.label) AS fraud_label,
       coalesce(old.rate, (SELECT rate FROM latest_dollar_rate))::DOUBLE AS exchange_rate,
       CASE WHEN old IS NULL THEN 'inserted'
            WHEN fraud_label IS DISTINCT FROM old.label THEN 'relabelled'
            ELSE 'unchanged' END AS outcome
FROM merged
