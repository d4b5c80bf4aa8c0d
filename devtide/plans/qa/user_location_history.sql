-- Each user's runs of one location, in time order.
WITH kept AS (
    SELECT * FROM qa_users QUALIFY seq = max(seq) OVER (PARTITION BY id, record_ts)
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY record_ts)
              - row_number() OVER (PARTITION BY id, location ORDER BY record_ts) AS run
    FROM kept
),
periods AS (
    SELECT id, location, min(record_ts) AS valid_from, count(*) AS records FROM runs GROUP BY id, location, run
)
SELECT id AS user_id, (row_number() OVER in_time)::INTEGER AS period_no, location, valid_from,
       lead(valid_from) OVER in_time AS valid_to, records
FROM periods WINDOW in_time AS (PARTITION BY id ORDER BY valid_from)
