-- Questions per country and tag, with their location quotient.
WITH posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
users AS (
    SELECT * FROM qa_users QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM posts)
    WHERE post_type_id = 1 AND tag <> ''
),
placed AS (
    SELECT id, min(country) AS country
    FROM users JOIN countries ON lower(country) = lower(
        trim(string_split(location, ',')[-1], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
    GROUP BY id
),
counts AS (
    SELECT country, tag, count(*) AS questions FROM tagged JOIN placed ON owner_user_id = placed.id GROUP BY ALL
)
SELECT *, questions * sum(questions) OVER ()
          / (sum(questions) OVER (PARTITION BY country) * sum(questions) OVER (PARTITION BY tag)) AS quotient
FROM counts
