-- uses: decoded_rates
SELECT * FROM decoded_rates WHERE rate > 0
