SELECT window_start, window_end, category,
       count(*) FILTER (lateness = 'on_time') AS on_time,
       count(*) FILTER (lateness = 'allowed') AS allowed,
       count(*) FILTER (lateness = 'too_late') AS too_late,
       {cents: sum({exact: amount})} AS full_total,
       {cents: sum({exact: amount}) FILTER (lateness <> 'on_time')} AS dropped_total,
       {cents: sum({exact: amount}) FILTER (lateness = 'allowed')} AS recovered_total
FROM stamped_records
GROUP BY window_start, window_end, category
HAVING allowed + too_late > 0
