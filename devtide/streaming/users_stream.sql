-- The user topic, decoded with keys in any case and integers quoted or not.
WITH messages AS (
    SELECT *, try_cast(msg_value AS JSON) AS j FROM topic_messages
),
objects AS (
    SELECT *, json_keys(j) AS names, [lower(name) FOR name IN json_keys(j)] AS folded
    FROM messages WHERE json_type(j) = 'OBJECT'
)
SELECT seq, record_ts,
       try_cast(regexp_extract(j ->> names[list_position(folded, 'id')], '^[+-]?\d+$') AS BIGINT)
           AS id,
       try_cast(regexp_extract(j ->> names[list_position(folded, 'reputation')], '^[+-]?\d+$') AS BIGINT)
           AS reputation,
       j ->> names[list_position(folded, 'lastaccessdate')] AS last_access_date,
       j ->> names[list_position(folded, 'location')] AS location
FROM objects WHERE topic = 'Users'
