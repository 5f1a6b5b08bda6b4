-- uses: valid_rates
SELECT * FROM valid_rates
