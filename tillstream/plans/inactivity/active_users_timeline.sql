WITH nearby AS (
    SELECT *, {ten_seconds: arrival_ms} + 10000 * unnest(range(6)) AS tick_ms FROM user_arrivals
)
SELECT tick_ms, count(DISTINCT user_id) FILTER (arrival_ms BETWEEN tick_ms - 30000 AND tick_ms) AS active_users,
       count(*) FILTER (alerted AND arrival_ms + 30000 >= tick_ms - 10000 AND arrival_ms + 30000 < tick_ms) AS alerts
FROM nearby
GROUP BY tick_ms
HAVING active_users + alerts > 0
