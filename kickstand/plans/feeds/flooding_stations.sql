SELECT msg_key, count(*) AS estimated_messages, (sum(count(*)) OVER ())::BIGINT AS total_messages
FROM topic_messages
WHERE topic = 'station.status' AND msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY estimated_messages * 50 >= total_messages
