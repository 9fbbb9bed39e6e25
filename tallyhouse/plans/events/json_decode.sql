WITH messages AS MATERIALIZED (
    SELECT message_id, arrived_at, if(json_valid(payload), payload, '{}') AS body
    FROM topic_messages WHERE topic = 'transactions'
), decoded AS (
    SELECT message_id,
        CASE WHEN json_type(body, '$.transaction_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.transaction_id' AS BIGINT) END AS transaction_id,
        CASE WHEN json_type(body, '$.user_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(body ->> '$.user_id' AS BIGINT) END AS user_id,
        CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(body ->> '$.amount' AS DECIMAL(10, 2)) END AS amount,
        CASE WHEN regexp_full_match(body ->> '$.timestamp', '\d{4}-\d\d-\d\dT[\d:]{8}(\.\d{1,6})?')
            THEN try_cast(body ->> '$.timestamp' AS TIMESTAMP) END AS event_time,
        CASE WHEN json_type(body, '$.location') = 'VARCHAR'
            THEN body ->> '$.location' END AS location
    FROM messages
)
SELECT * FROM decoded
