-- What becomes of each month's questions in the seven-day join.
WITH questions AS (
    SELECT q.seq, q.record_ts, q.owner_user_id, count(u.seq) AS user_rows,
           count(*) FILTER (q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY)
               AS partners
    FROM qa_posts q LEFT JOIN qa_users u ON u.id = q.owner_user_id
    WHERE q.post_type_id = 1
    GROUP BY ALL
)
SELECT date_trunc('month', record_ts)::DATE AS month_start,
       CASE WHEN owner_user_id IS NULL THEN 'no_owner' WHEN user_rows = 0 THEN 'unknown_user'
            WHEN partners = 0 THEN 'outside_window' ELSE 'matched' END AS outcome,
       count(*) AS question_rows, sum(partners)::BIGINT AS pairs, max(partners) AS max_partners
FROM questions GROUP BY ALL
