WITH judged AS (
    SELECT *, max(least(event_time, arrival_ms))
                  OVER (ORDER BY arrival_ms, record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS honest_peak
    FROM stamped_records
), leaders AS (
    SELECT * FROM stamped_records WHERE peak IS NULL OR event_time > peak
)
SELECT l.record_id, l.user_id, l.event_time - l.arrival_ms AS lead_ms,
       count(*) AS victims, {cents: sum({exact: v.amount})} AS victim_total
FROM judged AS v JOIN leaders AS l ON l.event_time = v.peak
WHERE v.lateness = 'too_late' AND v.honest_peak < v.window_end + 10000
GROUP BY ALL
