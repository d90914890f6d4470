SELECT window_start, window_end, category, count(*) AS txn_count, window_end <= final_watermark AS closed
FROM stamped_records
WHERE lateness <> 'too_late' AND window_end + 5000 > final_watermark
GROUP BY ALL
