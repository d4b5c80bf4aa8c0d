-- Users, and those in the seven-day join, per current location.
WITH users AS (
    SELECT * FROM qa_users QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
active AS (
    SELECT DISTINCT u.id AS active_id
    FROM qa_users u JOIN qa_posts q ON u.id = q.owner_user_id AND q.post_type_id = 1
    WHERE q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
)
SELECT location, count(*) AS users, count(active_id) AS active_users, count(active_id) / count(*) AS active_share,
       avg(reputation) FILTER (active_id IS NOT NULL) AS mean_reputation
FROM users LEFT JOIN active ON id = active_id GROUP BY location
