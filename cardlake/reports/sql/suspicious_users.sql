-- uses: user_stretches
WITH users AS (
    SELECT user_id, count(*) FILTER (n_tx >= 3) AS n_runs, max(n_tx) AS longest_run,
           first(first_ts ORDER BY n_tx DESC, first_ts) AS longest_start,
           sum(n_tx) FILTER (n_tx >= 3) / sum(n_tx) AS run_share,
           sum(if(n_tx >= 3, n_fraud, 0))::BIGINT AS fraud_inside,
           sum(if(n_tx < 3, n_fraud, 0))::BIGINT AS fraud_outside
    FROM user_stretches
    GROUP BY 1
)
SELECT user_id, row_number() OVER (ORDER BY longest_run DESC, n_runs DESC, user_id) AS rank_no,
       * EXCLUDE (user_id)
FROM users
WHERE n_runs > 0
