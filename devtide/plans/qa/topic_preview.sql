-- The first ten messages of the joined topic.
SELECT seq, record_ts, msg_key, msg_value FROM topic_messages WHERE topic = 'JOINED_STREAM' ORDER BY seq LIMIT 10
