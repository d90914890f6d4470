SELECT record_id, user_id, count(*) OVER so_far AS running_count,
       {cents: sum({exact: amount}) OVER so_far} AS running_total
FROM txn_records
WHERE user_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_ms, record_id)
