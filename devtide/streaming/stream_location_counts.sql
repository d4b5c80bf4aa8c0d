-- The last message of each location: its total, with the null location counting 0.
WITH messages AS (
    SELECT *, try_cast(msg_value AS JSON) AS j FROM topic_messages
),
joined AS (
    SELECT j ->> '$.USERLOCATION' AS user_location, j ->> '$.QUESTIONTAGS' AS tags
    FROM messages WHERE topic = 'JOINED_STREAM'
)
SELECT user_location, count(user_location) AS location_count, user_location AS msg_key,
       json_merge_patch('{}', json_object('USERLOCATION', user_location, 'LocationCount', location_count))::VARCHAR
           AS msg_value
FROM joined GROUP BY user_location
