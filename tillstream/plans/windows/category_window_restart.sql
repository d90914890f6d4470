WITH first_run AS (
    SELECT max(event_time) - 5000 AS reached
    FROM txn_records
    WHERE 2 * arrival_ms <= (SELECT min(arrival_ms) + max(arrival_ms) FROM txn_records)
)
SELECT window_start, window_end, category, count(*) AS txn_count, {cents: sum({exact: amount})} AS total,
       if(window_end <= (SELECT reached FROM first_run), 1, 2)::BIGINT AS run_no
FROM stamped_records
WHERE lateness = 'on_time' AND window_end <= final_watermark
GROUP BY window_start, window_end, category
