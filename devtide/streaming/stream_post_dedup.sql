-- Each version of a post once.
SELECT id, record_ts, post_type_id, owner_user_id, score, tags FROM (SELECT DISTINCT * EXCLUDE (seq) FROM qa_posts)
