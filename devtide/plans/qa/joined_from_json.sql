-- The joined topic, decoded by exact key; only unquoted integers count as integers.
WITH messages AS (
    SELECT *, try_cast(msg_value AS JSON) AS j FROM topic_messages
)
SELECT seq,
       try_cast(regexp_extract((j -> '$.USERID')::VARCHAR, '^-?\d+$') AS BIGINT) AS user_id,
       try_cast(regexp_extract((j -> '$.QUESTIONID')::VARCHAR, '^-?\d+$') AS BIGINT) AS question_id,
       try_cast(regexp_extract((j -> '$.POSTTYPEID')::VARCHAR, '^-?\d+$') AS BIGINT) AS post_type_id,
       j ->> '$.QUESTIONCREATIONDATE' AS question_creation_date,
       try_cast(regexp_extract((j -> '$.QUESTIONVIEWCOUNT')::VARCHAR, '^-?\d+$') AS BIGINT) AS question_view_count,
       j ->> '$.QUESTIONTAGS' AS question_tags,
       try_cast(regexp_extract((j -> '$.USERREPUTATION')::VARCHAR, '^-?\d+$') AS BIGINT) AS user_reputation,
       j ->> '$.USERLASTACCESSDATE' AS user_last_access_date,
       j ->> '$.USERLOCATION' AS user_location
FROM messages WHERE topic = 'JOINED_STREAM'
