-- The stretch of activity that each alert ends.
WITH ends AS (
    SELECT user_id, arrival_ms AS last_activity_ms FROM user_arrivals WHERE alerted
)
SELECT r.user_id, min(r.arrival_ms) AS first_ms, last_activity_ms, last_activity_ms + 30000 AS alert_ms,
       count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM txn_records AS r ASOF JOIN ends AS e ON e.user_id = r.user_id AND r.arrival_ms <= e.last_activity_ms
GROUP BY r.user_id, last_activity_ms
