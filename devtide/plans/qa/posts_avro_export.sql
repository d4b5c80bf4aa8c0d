-- The export holds every post unchanged.
SELECT * EXCLUDE (seq, record_ts) FROM qa_posts
