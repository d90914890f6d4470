WITH top_keys AS (
    SELECT partition_id, msg_key AS top_key, count(*) AS sent
    FROM txn_messages
    WHERE msg_key IS NOT NULL
    GROUP BY partition_id, msg_key
    QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY sent DESC, msg_key) = 1
)
SELECT partition_id, count(*) AS messages, count(*) / (SELECT count(*) FROM txn_messages) AS share,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, count(DISTINCT msg_key) AS key_count,
       top_key, coalesce(sent, 0) AS top_key_messages
FROM txn_messages LEFT JOIN top_keys USING (partition_id)
GROUP BY partition_id, top_key, sent
