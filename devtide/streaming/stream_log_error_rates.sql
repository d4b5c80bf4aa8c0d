-- Events and errors per hour and basename.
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
),
timed AS (
    SELECT coalesce(epoch_ms(try_cast(regexp_extract(event ->> '$.headers.timestamp', '^\d{1,13}$') AS BIGINT)),
                    record_ts) AS happened,
           coalesce(event ->> '$.headers.basename', '') AS basename,
           upper(event ->> '$.headers.level') = 'ERROR' AS is_error
    FROM events
)
SELECT date_trunc('hour', happened) AS hour_start, basename, count(*) AS event_count,
       count(*) FILTER (is_error) AS error_count, count(*) FILTER (is_error) / count(*) AS error_share
FROM timed GROUP BY ALL
