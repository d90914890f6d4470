SELECT window_start, window_start + 10000 AS window_end, category,
       count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM (SELECT *, {ten_seconds: event_time} AS window_start FROM valid_messages)
GROUP BY ALL
