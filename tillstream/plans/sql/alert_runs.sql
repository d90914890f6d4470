-- The alerts, each with the run that raises it when a second run takes over halfway.
WITH first_run AS (
    SELECT max(arrival_ms) AS clock
    FROM txn_records
    WHERE 2 * arrival_ms <= (SELECT min(arrival_ms) + max(arrival_ms) FROM txn_records)
)
SELECT user_id, arrival_ms AS last_activity_ms, arrival_ms + 30000 AS alert_ms,
       if(arrival_ms + 30000 < (SELECT clock FROM first_run), 1, 2)::BIGINT AS run_no
FROM user_arrivals
WHERE alerted
