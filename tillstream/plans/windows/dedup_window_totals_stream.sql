WITH originals AS (
    SELECT *
    FROM stamped_messages
    QUALIFY coalesce(txn_id, '') = ''
         OR row_number() OVER (PARTITION BY txn_id, event_time ORDER BY arrival_ms, msg_id) = 1
)
SELECT window_start, window_end, category, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM originals
WHERE lateness = 'on_time' AND window_end <= final_watermark
GROUP BY ALL
