-- Every message with the number of messages that arrived on its topic before it.
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY seq) - 1 AS msg_offset, record_ts, msg_key, msg_value
FROM topic_messages
