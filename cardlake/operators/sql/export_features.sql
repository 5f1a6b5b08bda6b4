-- uses: typed_export
SELECT *,
       abs(amount_usd) AS amount_abs,
       try_cast(regexp_extract(time_text, '^([01]?[0-9]|2[0-3]):', 1) AS INTEGER) AS hour_of_day,
       coalesce(use_chip = 'Yes', false)::INTEGER AS chip,
       coalesce(errors <> '', false)::INTEGER AS is_error
FROM typed_export
