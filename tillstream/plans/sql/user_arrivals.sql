-- Each user's distinct arrival times, with the next one.
SELECT *, lead(arrival_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms) AS next_ms,
       coalesce(next_ms - arrival_ms > 30000, true) AS alerted
FROM (SELECT DISTINCT user_id, arrival_ms FROM txn_records WHERE user_id IS NOT NULL)
