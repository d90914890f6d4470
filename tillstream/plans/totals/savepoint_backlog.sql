WITH judged AS (
    SELECT s.savepoint_id, s.saved_ms, m.*, o.next_msg_id, coalesce(m.msg_id >= o.next_msg_id, true) AS is_unread
    FROM txn_messages AS m
    JOIN (SELECT savepoint_id, max(taken_ms) AS saved_ms FROM saved_offsets GROUP BY 1) AS s ON true
    LEFT JOIN saved_offsets AS o ON o.savepoint_id = s.savepoint_id AND o.partition_id = m.partition_id
)
SELECT savepoint_id, partition_id, count(next_msg_id) > 0 AS has_position, count(*) FILTER (is_unread) AS unread,
       coalesce(sum(strlen(payload)) FILTER (is_unread), 0)::BIGINT AS unread_bytes,
       count(*) FILTER (is_unread AND arrival_ms <= saved_ms) AS lag_at_save,
       min(arrival_ms) FILTER (is_unread) AS oldest_unread_ms
FROM judged
GROUP BY savepoint_id, partition_id
