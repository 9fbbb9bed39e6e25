WITH messages AS MATERIALIZED (
    SELECT message_id, arrived_at, if(json_valid(payload), payload, '{}') AS body
    FROM topic_messages WHERE topic = 'activity'
), actions AS (
    SELECT body ->> '$.user_id' AS user_id, arrived_at
    FROM messages WHERE json_type(body, '$.user_id') = 'VARCHAR'
)
SELECT board_day,
    row_number() OVER (PARTITION BY board_day ORDER BY count(*) DESC, min(arrived_at), user_id)
        ::INTEGER AS place,
    user_id, count(*) AS action_count
FROM (SELECT DISTINCT arrived_at::DATE AS board_day FROM actions)
JOIN actions ON arrived_at::DATE <= board_day
GROUP BY board_day, user_id
QUALIFY place <= 3
