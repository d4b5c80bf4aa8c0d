-- Each owner's posts, split at gaps of more than thirty minutes.
WITH gaps AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY owner_user_id ORDER BY record_ts) + INTERVAL 30 MINUTE
              AS gap
    FROM qa_posts WHERE owner_user_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap) OVER (PARTITION BY owner_user_id ORDER BY record_ts) AS session FROM gaps
)
SELECT owner_user_id AS user_id, min(record_ts) AS first_ts, max(record_ts) AS last_ts, count(*) AS posts,
       count(*) FILTER (post_type_id = 1) AS questions, count(*) FILTER (post_type_id = 2) AS answers
FROM numbered GROUP BY owner_user_id, session
