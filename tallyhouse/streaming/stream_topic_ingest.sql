WITH messages AS MATERIALIZED (
    SELECT message_id, arrived_at, if(json_valid(payload), payload, '{}') AS body
    FROM topic_messages WHERE topic = 'activity'
)
SELECT message_id, arrived_at,
    CASE WHEN json_type(body, '$.user_id') = 'VARCHAR'
        THEN body ->> '$.user_id' END AS user_id,
    CASE WHEN json_type(body, '$.action') = 'VARCHAR'
        THEN body ->> '$.action' END AS action,
    CASE WHEN regexp_full_match(body ->> '$.timestamp', '\d{4}-\d\d-\d\dT[\d:]{8}(\.\d{1,6})?')
        THEN try_cast(body ->> '$.timestamp' AS TIMESTAMP) END AS event_time
FROM messages
