SELECT 'first' AS kind, window_start, category, count(*) AS txn_count, NULL::BIGINT AS record_id
FROM periodic_records
WHERE lateness = 'on_time' AND window_end <= final_watermark
GROUP BY window_start, category
UNION ALL
SELECT DISTINCT 'update', window_start, category,
       count(*) OVER (PARTITION BY window_start, category ORDER BY period), NULL
FROM periodic_records
WHERE lateness <> 'too_late'
QUALIFY lateness = 'allowed'
UNION ALL
SELECT 'late', window_start, category, NULL, record_id FROM periodic_records WHERE lateness = 'too_late'
