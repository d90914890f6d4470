WITH ticks AS (
    SELECT {ten_seconds: arrival_ms} AS tick_start, count(*) AS arrivals, max(event_time) AS max_event_time
    FROM txn_records
    GROUP BY 1
), marked AS (
    SELECT *, max(max_event_time) OVER (ORDER BY tick_start) - 5000 AS watermark FROM ticks
)
SELECT *, watermark - lag(watermark) OVER (ORDER BY tick_start) AS advance_ms, tick_start + 10000 - watermark AS lag_ms
FROM marked
