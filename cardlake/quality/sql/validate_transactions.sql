-- uses: typed_export
WITH checked AS (
    SELECT row_id, concat_ws(',',
        CASE WHEN amount_usd IS NULL THEN 'bad_amount' END,
        CASE WHEN real_date IS NULL THEN 'bad_date' END,
        CASE WHEN coalesce(fraud_label, '') NOT IN ('Yes', 'No') THEN 'bad_label' END,
        CASE WHEN clock_time IS NULL THEN 'bad_time' END,
        CASE WHEN coalesce(card_id, '') = '' THEN 'missing_card' END,
        CASE WHEN coalesce(merchant_name, '') = '' THEN 'missing_merchant' END,
        CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user' END,
        CASE WHEN row_id > min(row_id) OVER (
            PARTITION BY user_id, card_id, date_text, time_text, amount_usd, merchant_name
        ) THEN 'repeat' END
    ) AS broken
    FROM typed_export
)
SELECT row_id, broken = '' AS accepted, nullif(broken, '') AS reasons FROM checked
