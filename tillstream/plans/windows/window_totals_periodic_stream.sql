SELECT window_start, window_end, category, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM periodic_records
WHERE lateness = 'on_time' AND window_end <= final_watermark
GROUP BY ALL
