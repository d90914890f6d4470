SELECT size_ms, event_time - (event_time % size_ms + size_ms) % size_ms AS window_start,
       grouping(category) = 1 AS all_categories, category, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM (SELECT *, unnest([10000, 60000, 3600000, 86400000])::BIGINT AS size_ms FROM txn_records)
GROUP BY size_ms, window_start, ROLLUP (category)
