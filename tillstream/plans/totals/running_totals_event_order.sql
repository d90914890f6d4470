SELECT record_id, user_id, count(*) OVER happened AS running_count,
       {cents: sum({exact: amount}) OVER happened} AS running_total,
       count(*) OVER arrived - count(*) OVER happened AS displacement
FROM txn_records
WHERE user_id IS NOT NULL
WINDOW happened AS (PARTITION BY user_id ORDER BY event_time, arrival_ms, record_id),
       arrived AS (PARTITION BY user_id ORDER BY arrival_ms, record_id)
