SELECT run_id, if(kind = 'late', {ten_seconds: event_time}, window_start) AS window_start, category,
       coalesce(max(txn_count), 0) AS logged_count, count(*) FILTER (kind = 'late') AS late_count,
       try_cast(logged_count::HUGEINT + late_count AS BIGINT) AS repaired_count
FROM parsed_lines
WHERE kind IN ('firing', 'late')
GROUP BY 1, 2, 3
