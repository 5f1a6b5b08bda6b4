-- uses: usable_rates
SELECT coalesce(arg_max(rate, log_offset), 25000) AS rate FROM usable_rates WHERE currency = 'USD'
