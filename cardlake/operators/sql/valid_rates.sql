-- uses: usable_rates
SELECT * REPLACE (rate::DOUBLE AS rate) FROM usable_rates
