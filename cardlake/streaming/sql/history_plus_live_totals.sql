-- uses: history_and_stream
WITH keys AS (
    SELECT event_day, amount_usd, bool_or(origin = 'lake') AS in_history, max(is_fraud) AS is_fraud
    FROM history_and_stream
    WHERE event_day IS NOT NULL
    GROUP BY user_id, card_id, date_text, time_text, amount_usd, merchant_name, event_day
)
SELECT event_day, count(*) FILTER (in_history) AS n_history,
       count(*) FILTER (NOT in_history) AS n_live, count(*) AS n_tx,
       sum(is_fraud)::BIGINT AS n_fraud, coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd,
       coalesce(sum(amount_usd) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_usd
FROM keys
GROUP BY 1
