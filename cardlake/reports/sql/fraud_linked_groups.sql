-- uses: distinct_lake
WITH RECURSIVE links AS (
    SELECT 'u' || user_id AS one, 'm' || merchant_name AS other
    FROM distinct_lake
    WHERE is_fraud = 1 AND user_id <> '' AND merchant_name <> '' AND merchant_state <> ''
    GROUP BY 1, 2
    HAVING count(*) >= 2
), edges AS (
    SELECT one, other FROM links UNION ALL SELECT other, one FROM links
), reached(node, user_id) AS (
    SELECT one, one[2:] FROM links
    UNION
    SELECT other, user_id FROM reached JOIN edges ON one = node
), members AS (
    SELECT node, if(node[1] = 'u', 'user', 'merchant') AS member_type, min(user_id) AS group_id
    FROM reached
    GROUP BY node
)
SELECT member_type, node[2:] AS member_name, group_id,
       count(*) FILTER (member_type = 'user') OVER (PARTITION BY group_id) AS n_users,
       count(*) FILTER (member_type = 'merchant') OVER (PARTITION BY group_id) AS n_merchants,
       (SELECT count(*) FROM edges WHERE one = node) AS n_links
FROM members
