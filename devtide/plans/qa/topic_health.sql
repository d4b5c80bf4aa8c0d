-- Malformed, repeated and late messages per topic and day.
WITH messages AS (
    SELECT *, try_cast(msg_value AS JSON) AS j FROM topic_messages
),
checked AS (
    SELECT topic, record_ts, json_type(j) IS DISTINCT FROM 'OBJECT' AS is_malformed,
           row_number() OVER (PARTITION BY topic, record_ts, msg_key, msg_value ORDER BY seq) > 1 AS is_repeat,
           epoch_us(max(record_ts) OVER (PARTITION BY topic ORDER BY seq)) - epoch_us(record_ts) AS lateness
    FROM messages
)
SELECT topic, record_ts::DATE AS sent_date, count(*) AS messages, count(*) FILTER (is_malformed) AS malformed,
       count(*) FILTER (is_repeat) AS repeats, count(*) FILTER (lateness > 0) AS late,
       count(*) FILTER (lateness > 86400000000) AS late_over_day, max(lateness) // 1000000 AS max_late_seconds
FROM checked GROUP BY ALL
