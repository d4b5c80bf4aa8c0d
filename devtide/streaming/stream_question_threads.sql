-- Each question with a summary of its answers, taking every post as it was last sent.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, seq DESC) = 1
)
SELECT q.id AS question_id, q.tags, count(a.id) AS answers, count(DISTINCT a.owner_user_id) AS answerers,
       coalesce(sum(a.score), 0)::BIGINT AS answer_score,
       first(a.id ORDER BY coalesce(a.score, 0) DESC, a.id) AS best_answer_id,
       coalesce(bool_or(a.id = q.accepted_answer_id), false) AS accepted,
       max(greatest(q.record_ts, a.record_ts)) AS last_ts
FROM posts q LEFT JOIN posts a ON a.post_type_id = 2 AND a.parent_id = q.id
WHERE q.post_type_id = 1
GROUP BY q.id, q.tags
