-- Tag occurrences per location over the seven-day join.
WITH joined AS (
    SELECT u.location AS user_location, q.tags
    FROM qa_users u JOIN qa_posts q ON u.id = q.owner_user_id AND q.post_type_id = 1
    WHERE q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
),
occurrences AS (
    SELECT * FROM (SELECT user_location, unnest(string_split(tags, '|')) AS tag FROM joined) WHERE tag <> ''
)
SELECT user_location, tag, count(*) AS tag_count FROM occurrences GROUP BY ALL
