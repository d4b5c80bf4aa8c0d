-- Each question with its owner's latest record that is not after it.
SELECT q.seq AS question_seq, q.id AS question_id, q.owner_user_id, u.seq AS user_seq, u.location, u.reputation,
       (epoch_us(q.record_ts) - epoch_us(u.record_ts)) // 1000000 AS age_seconds
FROM qa_posts q LEFT JOIN qa_users u ON u.id = q.owner_user_id AND u.record_ts <= q.record_ts
WHERE q.post_type_id = 1
QUALIFY row_number() OVER (PARTITION BY q.seq ORDER BY u.record_ts DESC, u.seq DESC) = 1
