-- The three leading tags of each location.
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
SELECT user_location, (row_number() OVER (PARTITION BY user_location ORDER BY count(*) DESC, tag))::INTEGER AS place,
       tag, count(*) AS tag_count
FROM occurrences WHERE user_location IS NOT NULL GROUP BY user_location, tag QUALIFY place <= 3
