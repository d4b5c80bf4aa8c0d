-- Frequent tag sets, grown one tag at a time from the frequent single tags.
WITH RECURSIVE posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM posts)
    WHERE post_type_id = 1 AND tag <> ''
),
total AS (
    SELECT count(DISTINCT id) AS n FROM tagged
),
members AS (
    SELECT id, tag, count(*) OVER (PARTITION BY tag) / n AS support
    FROM tagged, total QUALIFY count(*) OVER (PARTITION BY tag) >= greatest(2, n / 1000)
),
subsets AS (
    SELECT id, [tag] AS tags, support AS expected FROM members
    UNION ALL
    SELECT s.id, list_append(s.tags, m.tag), s.expected * m.support
    FROM subsets s JOIN members m ON m.id = s.id AND m.tag > s.tags[-1]
)
SELECT array_to_string(tags, '|') AS tag_set, len(tags)::INTEGER AS set_size, count(*) AS questions,
       count(*) / n AS support, count(*) / n / min(expected) AS lift
FROM subsets, total GROUP BY tags, n HAVING count(*) >= greatest(2, n / 1000)
