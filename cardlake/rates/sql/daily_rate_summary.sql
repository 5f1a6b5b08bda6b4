-- uses: usable_rates
WITH days AS (
    SELECT currency, quoted_at::DATE AS day, count(*) AS n, max(rate) AS high, min(rate) AS low,
           first(rate ORDER BY quoted_at, log_offset) AS opening,
           last(rate ORDER BY quoted_at, log_offset) AS closing
    FROM usable_rates
    WHERE currency IS NOT NULL AND quoted_at IS NOT NULL
    GROUP BY 1, 2
), calendar AS (
    SELECT currency, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS rate_day
    FROM days
    GROUP BY currency
)
SELECT days.currency, rate_day, if(day = rate_day, n, 0) AS n_quotes,
       if(day = rate_day, opening, closing)::DOUBLE AS open_rate,
       if(day = rate_day, high, closing)::DOUBLE AS high_rate,
       if(day = rate_day, low, closing)::DOUBLE AS low_rate,
       closing::DOUBLE AS close_rate,
       (closing - lag(closing) OVER (PARTITION BY days.currency ORDER BY rate_day))::DOUBLE
           AS close_change
FROM calendar ASOF JOIN days ON calendar.currency = days.currency AND rate_day >= day
