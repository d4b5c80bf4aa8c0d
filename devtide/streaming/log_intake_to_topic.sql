-- Each event of the payloads that are arrays of well-typed events.
WITH requests AS (
    SELECT *, try_cast(payload AS JSON) AS j FROM log_requests
),
items AS (
    SELECT seq, record_ts, unnest(j -> '$[*]') AS event, generate_subscripts(j -> '$[*]', 1) - 1 AS pos
    FROM requests WHERE json_type(j) = 'ARRAY'
),
events AS (
    SELECT * FROM items
    QUALIFY bool_and(
        json_type(event) = 'OBJECT'
        AND coalesce(json_type(event, '$.body'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(event, '$.headers'), 'NULL') IN ('NULL', 'OBJECT')
        AND list_has_all(['VARCHAR'], json_type(event, '$.headers.*'))
    ) OVER (PARTITION BY seq)
)
SELECT seq, pos::INTEGER AS pos, 'flume-logs' AS topic, event ->> '$.headers.basename' AS basename,
       event ->> '$.headers.host' AS host, coalesce(len(json_keys(event, '$.headers')), 0)::INTEGER AS header_count,
       coalesce(event ->> '$.body', '') AS body
FROM events
