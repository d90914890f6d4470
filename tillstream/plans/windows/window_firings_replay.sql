WITH counts AS (
    SELECT window_start, window_end, category, count(*) AS txn_count, NULL::BIGINT AS record_id
    FROM stamped_records
    WHERE lateness = 'on_time' AND window_end <= final_watermark
    GROUP BY window_start, window_end, category
    UNION ALL
    SELECT window_start, window_end, category,
           count(*) OVER (PARTITION BY window_start, category ORDER BY arrival_ms, record_id), record_id
    FROM stamped_records
    WHERE lateness <> 'too_late'
    QUALIFY lateness = 'allowed'
)
SELECT window_start, window_end, category,
       row_number() OVER (PARTITION BY window_start, category ORDER BY txn_count) AS firing, txn_count, record_id
FROM counts
