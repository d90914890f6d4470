SELECT user_id, max(arrival_ms) AS last_activity_ms, max(arrival_ms) + 30000 AS due_ms
FROM txn_records
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING due_ms >= (SELECT max(arrival_ms) FROM txn_records)
