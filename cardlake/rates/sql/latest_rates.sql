-- uses: valid_rates
SELECT currency, log_offset, rate, quoted_at, count(*) OVER (PARTITION BY currency) AS n_updates
FROM valid_rates
WHERE currency IS NOT NULL
QUALIFY log_offset = max(log_offset) OVER (PARTITION BY currency)
