-- The count of each closed window after all corrections.
SELECT window_start, window_end, category, count(*) AS txn_count, count(*) FILTER (lateness = 'allowed') AS corrections
FROM stamped_records
WHERE lateness <> 'too_late' AND window_end <= final_watermark
GROUP BY ALL
