SELECT 'ingest' AS sink, 'ingest_log_job' AS job, count(*) AS line_count FROM valid_messages
UNION ALL
SELECT 'windows', 'category_window_job', count(DISTINCT (window_start, category))
FROM stamped_messages
WHERE lateness = 'on_time' AND window_end <= final_watermark
UNION ALL
SELECT 'totals', 'running_totals_job', count(user_id) FROM valid_messages
UNION ALL
SELECT 'ontime', 'late_data_job', count(*) FROM late_data_lines WHERE sink = 'ontime'
UNION ALL
SELECT 'late', 'late_data_job', count(*) FROM late_data_lines WHERE sink = 'late'
UNION ALL
SELECT 'activity', 'inactivity_job', count(*) + count(*) FILTER (gap IS NULL OR gap > 30000)
FROM (
    SELECT lead(arrival_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, msg_id) - arrival_ms AS gap
    FROM valid_messages
    WHERE user_id IS NOT NULL
)
