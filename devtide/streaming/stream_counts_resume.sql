-- The totals of both counts, as an unbroken run gives them.
WITH messages AS (
    SELECT *, try_cast(msg_value AS JSON) AS j FROM topic_messages
),
joined AS (
    SELECT j ->> '$.USERLOCATION' AS user_location, j ->> '$.QUESTIONTAGS' AS tags
    FROM messages WHERE topic = 'JOINED_STREAM'
),
occurrences AS (
    SELECT * FROM (SELECT user_location, unnest(string_split(tags, '|')) AS tag FROM joined) WHERE tag <> ''
)
SELECT 'UserLocation_Counts' AS topic, user_location, NULL AS tag, count(user_location) AS total
FROM joined GROUP BY user_location
UNION ALL
SELECT 'TagLocation_Counts', user_location, tag, count(*) FROM occurrences GROUP BY user_location, tag
