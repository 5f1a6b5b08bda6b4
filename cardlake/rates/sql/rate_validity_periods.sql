-- uses: valid_rates
WITH quotes AS (
    SELECT currency, quoted_at, arg_max(rate, log_offset) AS rate
    FROM valid_rates
    WHERE currency IS NOT NULL AND quoted_at IS NOT NULL
    GROUP BY 1, 2
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY currency ORDER BY quoted_at)
              - row_number() OVER (PARTITION BY currency, rate ORDER BY quoted_at) AS period
    FROM quotes
)
SELECT currency, min(quoted_at) AS valid_from,
       lead(min(quoted_at)) OVER (PARTITION BY currency ORDER BY min(quoted_at)) AS valid_to,
       rate, count(*) AS n_quotes
FROM numbered
GROUP BY currency, rate, period
