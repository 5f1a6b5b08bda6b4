-- uses: typed_lake
WITH grouped AS (
    SELECT *,
           unnest(['total', 'hour', 'day', 'place', 'merchant', 'user']) AS report_name,
           unnest([NULL, strftime(event_ts, '%H'), event_day::VARCHAR, merchant_state,
                   merchant_name, user_id]) AS group_text
    FROM typed_lake
)
SELECT report_name, group_text, CASE WHEN report_name = 'place' THEN merchant_city END AS city_text,
       count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud,
       coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd,
       coalesce(sum(amount_vnd), 0)::DOUBLE AS total_vnd,
       coalesce(sum(amount_vnd) FILTER (is_fraud = 1), 0)::DOUBLE AS fraud_vnd
FROM grouped
GROUP BY 1, 2, 3
