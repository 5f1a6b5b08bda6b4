-- uses: distinct_lake
WITH tx AS MATERIALIZED (
    SELECT *, row_number() OVER () AS id FROM distinct_lake
    WHERE user_id <> '' AND card_id <> '' AND merchant_name <> '' AND event_ts IS NOT NULL
), answered AS (
    SELECT purchase.id
    FROM tx refund JOIN tx purchase USING (user_id, card_id, merchant_name)
    WHERE refund.amount_usd < 0 AND purchase.amount_usd = -refund.amount_usd
      AND purchase.event_ts BETWEEN refund.event_ts - INTERVAL 30 DAY AND refund.event_ts
    QUALIFY row_number() OVER (
        PARTITION BY refund.id
        ORDER BY purchase.event_ts DESC, purchase.is_fraud DESC, purchase.date_text,
                 purchase.time_text
    ) = 1
)
SELECT merchant_name, count(*) AS n_fraud, sum(amount_usd)::DOUBLE AS gross_usd,
       count(*) FILTER (refunded) AS n_refunded,
       sum(if(refunded, amount_usd, 0))::DOUBLE AS refunded_usd,
       sum(if(refunded, 0, amount_usd))::DOUBLE AS net_usd
FROM (SELECT *, id IN (SELECT id FROM answered) AS refunded FROM tx)
WHERE is_fraud = 1 AND amount_usd > 0
GROUP BY 1
