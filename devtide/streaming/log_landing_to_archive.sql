-- What the log topic, the archive and the quarantine hold once every posted payload has been taken in.
WITH posts AS (
    SELECT payload, json_extract(j, '$[*]') AS events,
           coalesce(json_type(j) = 'ARRAY' AND NOT list_contains([
               json_type(event) = 'OBJECT'
               AND coalesce(json_type(event, '$.body'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(event, '$.headers'), 'NULL') IN ('NULL', 'OBJECT')
               AND list_has_all(['VARCHAR'], json_type(event, '$.headers.*'))
               FOR event IN json_extract(j, '$[*]')
           ], false), false) AS good
    FROM (SELECT payload, try_cast(payload AS JSON) AS j FROM log_requests WHERE payload <> '')
),
events AS (
    SELECT coalesce(event ->> '$.headers.basename', '') AS basename, coalesce(event ->> '$.body', '') AS body
    FROM (SELECT unnest(events) AS event FROM posts WHERE good)
),
held AS (
    SELECT 'topic' AS stage, basename, 1 AS records, strlen(body) AS size FROM events
    UNION ALL
    SELECT 'archive', basename, len(string_split(body, chr(10))), strlen(body) + 1 FROM events
    UNION ALL
    SELECT 'quarantine', NULL, 1, strlen(payload) FROM posts WHERE NOT good
)
SELECT stage, basename, sum(records)::BIGINT AS records, sum(size)::BIGINT AS byte_count FROM held GROUP BY ALL
