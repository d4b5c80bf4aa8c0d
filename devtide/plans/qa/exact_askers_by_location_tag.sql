-- Tag occurrences and distinct askers per location over the seven-day join.
WITH occurrences AS (
    SELECT u.location AS user_location, u.id AS user_id, unnest(string_split(q.tags, '|')) AS tag
    FROM qa_users u JOIN qa_posts q ON u.id = q.owner_user_id AND q.post_type_id = 1
    WHERE q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
)
SELECT user_location, tag, count(*) AS tag_count, count(DISTINCT user_id) AS askers
FROM occurrences WHERE tag <> '' GROUP BY ALL
