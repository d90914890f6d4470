-- The valid messages with the watermark that each met.
SELECT *, CASE WHEN watermark >= window_end + 5000 THEN 'too_late'
               WHEN watermark >= window_end THEN 'allowed' ELSE 'on_time' END AS lateness
FROM (
    SELECT *, {ten_seconds: event_time} AS window_start, window_start + 10000 AS window_end,
           max(event_time) OVER (ORDER BY arrival_ms, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               - 5000 AS watermark,
           max(event_time) OVER () - 5000 AS final_watermark
    FROM valid_messages
)
