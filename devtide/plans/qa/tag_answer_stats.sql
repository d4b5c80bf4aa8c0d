-- How often and how fast each tag's questions are answered.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
timed AS (
    SELECT *, epoch_ms(try_cast(
        regexp_extract(creation_date, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}$') AS TIMESTAMP)) AS ms
    FROM posts
),
tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM timed)
    WHERE post_type_id = 1 AND tag <> ''
),
outcomes AS (
    SELECT q.tag, q.id, count(a.id) > 0 AS is_answered, bool_or(a.id = q.accepted_answer_id) AS is_accepted,
           min(a.ms - q.ms) FILTER (a.ms >= q.ms) AS wait
    FROM tagged q LEFT JOIN timed a ON a.parent_id = q.id AND a.post_type_id = 2
    GROUP BY q.tag, q.id
)
SELECT tag, count(*) AS questions, count(*) FILTER (is_answered) AS answered,
       count(*) FILTER (is_accepted) AS accepted, median(wait::DOUBLE) AS median_wait_ms
FROM outcomes GROUP BY tag
