WITH counts AS (
    SELECT {ten_seconds: event_time} AS window_start, category, count(*) AS txn_count FROM txn_records GROUP BY ALL
), history AS (
    SELECT *, window_start - 10000 * unnest(range(1, 31)) AS earlier_start FROM counts
)
SELECT h.window_start, h.category, h.txn_count, avg(coalesce(c.txn_count, 0)) AS baseline_mean,
       (h.txn_count - baseline_mean) / sqrt(1 + var_pop(coalesce(c.txn_count, 0))) AS score
FROM history AS h
LEFT JOIN counts AS c ON c.window_start = h.earlier_start AND c.category IS NOT DISTINCT FROM h.category
GROUP BY h.window_start, h.category, h.txn_count
