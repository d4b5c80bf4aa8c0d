-- The last message of each location and tag: its total.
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
SELECT user_location, tag, count(*) AS tag_count, tag AS msg_key,
       json_merge_patch(
           '{}', json_object('USERLOCATION', user_location, 'Tag', tag, 'TagCountByLocation', tag_count)
       )::VARCHAR AS msg_value
FROM occurrences GROUP BY user_location, tag
