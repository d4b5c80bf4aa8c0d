-- The five best-scoring answerers of each tag.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
users AS (
    SELECT * FROM qa_users QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM posts)
    WHERE post_type_id = 1 AND tag <> ''
),
totals AS (
    SELECT q.tag, a.owner_user_id AS user_id, count(*) AS answers, sum(coalesce(a.score, 0))::BIGINT AS total_score
    FROM tagged q JOIN posts a ON a.parent_id = q.id
    WHERE a.post_type_id = 2 AND a.owner_user_id IS NOT NULL
    GROUP BY ALL
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY total_score DESC, answers DESC, user_id))::INTEGER AS place,
       user_id, answers, total_score, display_name, location
FROM totals LEFT JOIN users ON user_id = id QUALIFY place <= 5
