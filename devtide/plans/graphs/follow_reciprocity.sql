-- Each developer's follows, and those that are returned.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
listed AS (
    SELECT id::VARCHAR AS follower, unnest(following_list) AS followed FROM profiles
    UNION
    SELECT unnest(follower_list), id::VARCHAR FROM profiles
),
follows AS (
    SELECT a.id AS src, b.id AS dst
    FROM listed JOIN profiles a ON a.id::VARCHAR = follower JOIN profiles b ON b.id::VARCHAR = followed
    WHERE a.id <> b.id
)
SELECT f.src AS id, count(*) AS following_count, count(back.src) AS returned, count(back.src) / count(*) AS reciprocity
FROM follows f LEFT JOIN follows back ON back.src = f.dst AND back.dst = f.src GROUP BY f.src
