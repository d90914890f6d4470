-- The lines of the late-data job. arrival_ms is that of the message that caused the line, if one did.
WITH counts AS (
    SELECT window_start, window_end, category, count(*) AS txn_count, NULL AS arrival_ms
    FROM stamped_messages
    WHERE lateness = 'on_time' AND window_end <= final_watermark
    GROUP BY window_start, window_end, category
    UNION ALL
    SELECT window_start, window_end, category,
           count(*) OVER (PARTITION BY window_start, category ORDER BY arrival_ms, msg_id), arrival_ms
    FROM stamped_messages
    WHERE lateness <> 'too_late'
    QUALIFY lateness = 'allowed'
)
SELECT 'ontime' AS sink, window_end, arrival_ms,
       'window[' || window_start || ' - ' || window_end || '] category=' || {text: category}
           || ' count=' || txn_count AS line
FROM counts
UNION ALL
SELECT 'late', window_end, arrival_ms, 'LATE ' || line FROM stamped_messages WHERE lateness = 'too_late'
