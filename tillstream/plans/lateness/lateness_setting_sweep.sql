WITH settings AS (
    SELECT delay_ms, unnest([0, 5000, 30000])::BIGINT AS allowed_ms
    FROM (SELECT unnest([0, 1000, 5000, 10000, 20000, 30000, 60000])::BIGINT AS delay_ms)
), judged AS (
    SELECT *, peak - delay_ms - window_end AS past_end FROM settings LEFT JOIN stamped_records ON true
)
SELECT delay_ms, allowed_ms,
       count(record_id) FILTER (peak IS NULL OR past_end < 0) AS on_time,
       count(record_id) FILTER (past_end >= 0 AND past_end < allowed_ms) AS allowed,
       count(record_id) FILTER (past_end >= allowed_ms) AS too_late,
       {cents: sum({exact: amount}) FILTER (past_end >= allowed_ms)} AS too_late_total
FROM judged
GROUP BY delay_ms, allowed_ms
