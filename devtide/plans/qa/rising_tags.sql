-- The fifty tags with the greatest damped growth over the last ninety days.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY seq = min(seq) OVER (PARTITION BY id)
),
aged AS (
    SELECT *, max(record_ts::DATE) OVER () - record_ts::DATE AS age FROM posts WHERE post_type_id = 1
),
tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM aged)
    WHERE post_type_id = 1 AND tag <> ''
),
counts AS (
    SELECT tag, count(*) FILTER (age < 90) AS recent, count(*) FILTER (age BETWEEN 90 AND 179) AS earlier,
           (recent + 10) / (earlier + 10) AS growth
    FROM tagged GROUP BY tag
)
SELECT (row_number() OVER (ORDER BY growth DESC, recent DESC, tag))::INTEGER AS place, *
FROM counts WHERE recent > 0 QUALIFY place <= 50
