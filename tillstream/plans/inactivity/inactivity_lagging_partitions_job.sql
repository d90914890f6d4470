WITH lagged AS (
    SELECT *, arrival_ms + if(partition_id % 2 = 0, 0, 90000) AS read_ms FROM decoded_messages
), clocked AS (
    SELECT *, max(arrival_ms) OVER (ORDER BY read_ms, msg_id) AS seen_ms FROM lagged
)
SELECT msg_id, user_id, seen_ms, seen_ms + 30000 AS alert_ms, seen_ms - arrival_ms AS behind_ms
FROM clocked
WHERE reason IS NULL AND user_id IS NOT NULL
QUALIFY coalesce(lead(seen_ms) OVER (PARTITION BY user_id ORDER BY read_ms, msg_id) - seen_ms > 30000, true)
