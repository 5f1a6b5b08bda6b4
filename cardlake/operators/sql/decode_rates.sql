-- uses: decoded_rates
SELECT log_offset, currency, rate::DOUBLE AS rate, quoted_at, defaulted FROM decoded_rates
