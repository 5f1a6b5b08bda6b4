-- uses: distinct_export
WITH listed AS (
    SELECT *, list_distinct([lower(trim(piece, ' ')) FOR piece IN string_split(errors, ',')
                             IF trim(piece, ' ') <> '']) AS types
    FROM distinct_export
)
SELECT error_type, count(DISTINCT nullif(user_id, '')) AS n_users, count(*) AS n_tx,
       sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate
FROM (SELECT *, unnest(if(len(types) > 0, types, [NULL])) AS error_type FROM listed)
GROUP BY 1
