SELECT *, 'user=' || user_id || ' runningCount=' || running_count || ' runningTotal=' || {double: running_total} AS line
FROM (
    SELECT msg_id, user_id, count(*) OVER so_far AS running_count,
           {cents: sum({exact: amount}) OVER so_far} AS running_total
    FROM valid_messages
    WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_ms, msg_id)
)
