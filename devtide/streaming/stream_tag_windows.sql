-- Questions and views per tag in each seven-day window.
WITH tagged AS (
    SELECT * FROM (SELECT *, unnest(list_distinct(string_split(tags, '|'))) AS tag FROM qa_posts)
    WHERE post_type_id = 1 AND tag <> ''
)
SELECT record_ts::DATE - days_back::INTEGER AS window_start, tag, count(*) AS questions,
       sum(coalesce(view_count, 0))::BIGINT AS total_views
FROM tagged, range(7) AS offsets (days_back) GROUP BY ALL
