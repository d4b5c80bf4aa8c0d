-- The question topic, decoded with keys in any case and integers quoted or not.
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
       try_cast(regexp_extract(j ->> names[list_position(folded, 'posttypeid')], '^[+-]?\d+$') AS BIGINT)
           AS post_type_id,
       j ->> names[list_position(folded, 'creationdate')] AS creation_date,
       try_cast(regexp_extract(j ->> names[list_position(folded, 'viewcount')], '^[+-]?\d+$') AS BIGINT)
           AS view_count,
       try_cast(regexp_extract(j ->> names[list_position(folded, 'owneruserid')], '^[+-]?\d+$') AS BIGINT)
           AS owner_user_id,
       j ->> names[list_position(folded, 'tags')] AS tags
FROM objects WHERE topic = 'Question'
