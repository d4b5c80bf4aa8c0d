-- The questions without an answer sent at most a day after them.
WITH questions AS (
    SELECT * FROM qa_posts WHERE post_type_id = 1
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_ts, seq) = 1
)
SELECT id AS question_id, record_ts AS asked_ts, owner_user_id, tags
FROM questions q
WHERE NOT EXISTS (
    FROM qa_posts a WHERE a.post_type_id = 2 AND a.parent_id = q.id AND a.record_ts <= q.record_ts + INTERVAL 24 HOUR
)
