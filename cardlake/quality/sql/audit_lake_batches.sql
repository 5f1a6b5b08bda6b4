-- uses: typed_lake
WITH batches AS (
    SELECT batch_id, min(written_at) AS written_at, count(*) AS n_rows,
           count(DISTINCT exchange_rate) AS n_rates, bool_or(exchange_rate = 25000) AS used_default
    FROM typed_lake
    GROUP BY 1
), keys AS (
    SELECT batch_id, (user_id, card_id, date_text, time_text, amount_usd, merchant_name) AS key,
           count(*) AS n_copies
    FROM typed_lake
    GROUP BY 1, 2
), sightings AS (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY written_at, batch_id) AS sighting_no
    FROM keys JOIN batches USING (batch_id)
)
SELECT batch_id, written_at, n_rows, count(*) AS n_keys,
       count(*) FILTER (sighting_no > 1) AS n_seen_before, min(n_copies) >= 2 AS retried,
       n_rates, used_default
FROM sightings
GROUP BY ALL
