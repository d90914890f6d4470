SELECT record_id, arrival_ms, txn_id, user_id, category, amount, event_time
FROM txn_records
QUALIFY coalesce(txn_id, '') = '' OR row_number() OVER (PARTITION BY txn_id ORDER BY arrival_ms, record_id) = 1
