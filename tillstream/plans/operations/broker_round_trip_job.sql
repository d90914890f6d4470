SELECT 'ingest' AS sink, 'ingest_log_job' AS job, count(*) AS line_count FROM txn_records
UNION ALL
SELECT 'totals', 'running_totals_job', count(user_id) FROM txn_records
