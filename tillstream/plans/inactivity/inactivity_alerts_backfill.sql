SELECT user_id, arrival_ms AS last_activity_ms, arrival_ms + 30000 AS alert_ms, next_ms AS returned_ms,
       'ALERT inactive user=' || user_id || ' (no transactions for 30s)' AS line
FROM user_arrivals
WHERE alerted
