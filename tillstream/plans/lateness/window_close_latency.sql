WITH closers AS (
    SELECT w.window_start, r.record_id AS closing_record_id, r.arrival_ms AS closed_ms
    FROM (SELECT DISTINCT window_start, window_end FROM stamped_records) AS w
    JOIN (SELECT * FROM stamped_records WHERE peak IS NULL OR event_time > peak) AS r
      ON r.event_time >= w.window_end + 5000 AND coalesce(r.peak, -1e16::BIGINT) < w.window_end + 5000
)
SELECT window_start, window_end, count(*) AS txn_count, closing_record_id, closed_ms,
       closed_ms - window_end AS latency_ms, count(*) FILTER (lateness <> 'on_time') AS after_close
FROM stamped_records LEFT JOIN closers USING (window_start)
GROUP BY ALL
