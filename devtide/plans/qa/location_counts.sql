-- Records of the seven-day join per location; the null location counts 0.
WITH joined AS (
    SELECT u.location AS user_location, q.tags
    FROM qa_users u JOIN qa_posts q ON u.id = q.owner_user_id AND q.post_type_id = 1
    WHERE q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
)
SELECT user_location, count(user_location) AS location_count FROM joined GROUP BY ALL
