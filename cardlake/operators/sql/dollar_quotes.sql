-- uses: usable_rates
SELECT quoted_at, max(log_offset) AS rate_offset, arg_max(rate, log_offset) AS rate
FROM usable_rates
WHERE currency = 'USD' AND quoted_at IS NOT NULL
GROUP BY quoted_at
