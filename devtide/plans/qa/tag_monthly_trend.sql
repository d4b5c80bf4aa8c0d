-- Each tag's questions per month, beside the month's total and the months before.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
dated AS (
    SELECT *, date_trunc('month', try_cast(regexp_extract(creation_date, '^\d{4}-\d\d-\d\d') AS DATE))::DATE
              AS month_start
    FROM posts WHERE post_type_id = 1
),
tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM dated)
    WHERE post_type_id = 1 AND tag <> ''
),
counts AS (
    SELECT tag, month_start, count(*) AS n FROM tagged GROUP BY ALL
),
months AS (
    SELECT month_start, count(*) AS n FROM dated GROUP BY ALL
)
SELECT c.tag, c.month_start, c.n AS questions, c.n / m.n AS month_share, coalesce(c1.n, 0) AS previous_questions,
       c.n + coalesce(c1.n, 0) + coalesce(c2.n, 0) AS three_month_questions
FROM counts c
JOIN months m ON m.month_start = c.month_start
LEFT JOIN counts c1 ON c1.tag = c.tag AND c1.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN counts c2 ON c2.tag = c.tag AND c2.month_start = c.month_start - INTERVAL 2 MONTH
