-- uses: usable_rates, dollar_quotes, typed_lake
WITH quotes AS (
    SELECT *, date_trunc('week', quoted_at) AS week FROM usable_rates WHERE currency = 'USD'
), medians AS (
    SELECT week, list(rate ORDER BY rate)[(count(*) + 1) // 2] AS middle FROM quotes GROUP BY 1
), priced AS (
    SELECT rate_offset AS log_offset, count(*) AS n, sum(amount_usd)::DECIMAL(24, 2) AS usd
    FROM typed_lake ASOF JOIN dollar_quotes ON event_ts >= quoted_at
    GROUP BY 1
)
SELECT log_offset, quoted_at, rate::DOUBLE AS rate, middle::DOUBLE AS week_median,
       coalesce(n, 0) AS n_tx, coalesce(usd * (rate - middle), 0)::DOUBLE AS error_vnd
FROM quotes JOIN medians USING (week) LEFT JOIN priced USING (log_offset)
WHERE abs(rate - middle) * 50 > middle
