-- Each user's latest record, with their first time and number of records.
SELECT id, seq, record_ts, reputation, display_name, last_access_date, location,
       min(record_ts) OVER (PARTITION BY id) AS first_seen, count(*) OVER (PARTITION BY id) AS records
FROM qa_users QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_ts DESC, seq DESC) = 1
