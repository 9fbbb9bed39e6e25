WITH messages AS MATERIALIZED (
    SELECT message_id, arrived_at, if(json_valid(payload), payload, '{}') AS body
    FROM topic_messages WHERE topic = 'activity'
), actions AS (
    SELECT body ->> '$.user_id' AS user_id, arrived_at
    FROM messages WHERE json_type(body, '$.user_id') = 'VARCHAR'
)
SELECT user_id, count(*) AS action_count FROM actions GROUP BY user_id
