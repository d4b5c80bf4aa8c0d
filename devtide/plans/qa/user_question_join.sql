-- Each user record with each of that user's questions sent within seven days.
SELECT u.seq AS user_seq, q.seq AS question_seq, u.id AS user_id, q.id AS question_id, q.post_type_id,
       q.creation_date AS question_creation_date, q.view_count AS question_view_count, q.tags AS question_tags,
       u.reputation AS user_reputation, u.last_access_date AS user_last_access_date, u.location AS user_location
FROM qa_users u JOIN qa_posts q ON u.id = q.owner_user_id AND q.post_type_id = 1
WHERE q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
