-- The records with the watermark of their ten-minute delivery.
WITH delivered AS (
    SELECT *, arrival_ms - (arrival_ms % 600000 + 600000) % 600000 AS period,
           {ten_seconds: event_time} AS window_start, window_start + 10000 AS window_end,
           max(event_time) OVER () - 5000 AS final_watermark
    FROM txn_records
), stamped AS (
    SELECT *, max(event_time) OVER (ORDER BY period RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - 5000 AS watermark
    FROM delivered
)
SELECT *, CASE WHEN watermark >= window_end + 5000 THEN 'too_late'
               WHEN watermark >= window_end THEN 'allowed' ELSE 'on_time' END AS lateness
FROM stamped
