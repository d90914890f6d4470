WITH marked AS (
    SELECT *, count(reason) OVER (PARTITION BY partition_id ORDER BY arrival_ms, msg_id) AS failures
    FROM decoded_messages
)
SELECT partition_id, count(*) FILTER (failures = 0) AS accepted, count(*) FILTER (failures > 0) AS blocked,
       min(msg_id) FILTER (failures = 1 AND reason IS NOT NULL) AS failed_msg_id,
       min('Failed to parse Transaction from: ' || {text: payload})
           FILTER (failures = 1 AND reason IS NOT NULL) AS error
FROM marked
GROUP BY partition_id
