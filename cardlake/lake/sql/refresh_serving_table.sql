-- uses: typed_lake
SELECT load_no, count(batch_id) AS table_rows, count(batch_id) AS view_rows,
       count(DISTINCT date_text) AS n_dates, coalesce(sum(amount_usd), 0)::DOUBLE AS total_usd
FROM (VALUES (1), (2)) loads(load_no)
LEFT JOIN typed_lake ON if(written_at < TIMESTAMP '2024-01-01', 1, 2) <= load_no
GROUP BY 1
