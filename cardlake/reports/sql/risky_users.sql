-- uses: typed_lake
SELECT row_number() OVER (ORDER BY avg(is_fraud) DESC, user_id)::INTEGER AS rank_no,
       user_id, count(*) AS n_tx, sum(is_fraud)::BIGINT AS n_fraud, avg(is_fraud) AS fraud_rate,
       count(DISTINCT card_id) FILTER (is_fraud = 1 AND card_id <> '') AS n_cards_hit
FROM typed_lake
WHERE user_id <> ''
GROUP BY user_id
HAVING count(*) >= 5
QUALIFY rank_no <= 20
