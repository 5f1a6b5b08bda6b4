-- uses: typed_lake, dollar_quotes
WITH repriced AS (
    SELECT *, if(event_ts IS NULL, exchange_rate, coalesce(rate, 25000)) AS new_rate,
           amount_usd::DECIMAL(24, 2) * new_rate AS new_vnd
    FROM typed_lake ASOF LEFT JOIN dollar_quotes ON event_ts >= quoted_at
)
SELECT event_day, count(*) AS n_tx, count(*) FILTER (new_rate <> exchange_rate) AS n_changed,
       coalesce(sum(amount_vnd), 0)::DOUBLE AS stored_vnd,
       coalesce(sum(new_vnd), 0)::DOUBLE AS restated_vnd,
       coalesce(sum(new_vnd - amount_vnd), 0)::DOUBLE AS difference_vnd
FROM repriced
GROUP BY 1
