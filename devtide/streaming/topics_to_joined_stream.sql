-- Each user message with each of that user's question messages sent within seven days.
WITH messages AS (
    SELECT *, try_cast(msg_value AS JSON) AS j FROM topic_messages
),
objects AS (
    SELECT *, json_keys(j) AS names, [lower(name) FOR name IN json_keys(j)] AS folded
    FROM messages WHERE json_type(j) = 'OBJECT'
),
users AS (
    SELECT seq, record_ts,
           try_cast(regexp_extract(j ->> names[list_position(folded, 'id')], '^[+-]?\d+$') AS BIGINT)
               AS id,
           try_cast(regexp_extract(j ->> names[list_position(folded, 'reputation')], '^[+-]?\d+$') AS BIGINT)
               AS reputation,
           j ->> names[list_position(folded, 'lastaccessdate')] AS last_access_date,
           j ->> names[list_position(folded, 'location')] AS location
    FROM objects WHERE topic = 'Users'
),
questions AS (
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
)
SELECT u.id AS user_id, q.id AS question_id, q.post_type_id, q.creation_date AS question_creation_date,
       q.view_count AS question_view_count, q.tags AS question_tags, u.reputation AS user_reputation,
       u.last_access_date AS user_last_access_date, u.location AS user_location
FROM users u JOIN questions q ON u.id = q.owner_user_id
WHERE q.record_ts BETWEEN u.record_ts - INTERVAL 7 DAY AND u.record_ts + INTERVAL 7 DAY
