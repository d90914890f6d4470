SELECT msg_id,
       if(2 * arrival_ms <= (SELECT min(arrival_ms) + max(arrival_ms) FROM txn_messages), 1, 2)::BIGINT AS run_no,
       user_id, count(*) OVER so_far AS running_count, {cents: sum({exact: amount}) OVER so_far} AS running_total
FROM valid_messages
WHERE user_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_ms, msg_id)
