-- uses: typed_transactions
SELECT user_id, card_id, date_text, time_text, amount_usd::DOUBLE AS amount_usd, merchant_name,
       count(*) FILTER (origin = 'export') AS n_export,
       count(*) FILTER (decode_status = 'ok') AS n_topic,
       CASE WHEN n_topic = 0 THEN 'lost' WHEN n_export = 0 THEN 'unexpected'
            WHEN n_topic > n_export THEN 'resent' ELSE 'short' END AS finding
FROM typed_transactions
GROUP BY user_id, card_id, date_text, time_text, amount_usd, merchant_name
HAVING n_export <> n_topic
