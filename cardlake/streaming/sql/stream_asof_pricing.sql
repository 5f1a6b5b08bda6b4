-- uses: typed_messages, usable_rates
WITH chosen AS (
    SELECT tx.*, (
        SELECT max({'quoted_at': quoted_at, 'position': rates.log_offset, 'rate': rate})
        FROM usable_rates rates
        WHERE currency = 'USD' AND rates.ingest_ts <= tx.ingest_ts AND quoted_at <= tx.event_ts
    ) AS quote
    FROM typed_messages tx
)
SELECT log_partition, log_offset, event_ts, amount_usd::DOUBLE AS amount_usd,
       coalesce(quote.rate, 25000)::DOUBLE AS exchange_rate, quote.position AS rate_offset,
       (amount_usd::DECIMAL(24, 2) * coalesce(quote.rate, 25000))::DOUBLE AS amount_vnd
FROM chosen
