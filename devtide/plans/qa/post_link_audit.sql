-- The links between questions and answers, by what is wrong with them.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
checked AS (
    SELECT 'parent' AS link, a.id,
           CASE WHEN q.id IS NULL THEN 'missing' WHEN q.post_type_id IS DISTINCT FROM 1 THEN 'wrong_type'
                ELSE 'sound' END AS verdict
    FROM posts a LEFT JOIN posts q ON q.id = a.parent_id
    WHERE a.post_type_id = 2 AND a.parent_id IS NOT NULL
    UNION ALL
    SELECT 'accepted_answer', q.id,
           CASE WHEN a.id IS NULL THEN 'missing' WHEN a.post_type_id IS DISTINCT FROM 2 THEN 'wrong_type'
                WHEN a.parent_id IS DISTINCT FROM q.id THEN 'other_thread' ELSE 'sound' END
    FROM posts q LEFT JOIN posts a ON a.id = q.accepted_answer_id
    WHERE q.post_type_id = 1 AND q.accepted_answer_id IS NOT NULL
)
SELECT link, verdict, count(*) AS posts, min(id) AS example_id FROM checked GROUP BY ALL
