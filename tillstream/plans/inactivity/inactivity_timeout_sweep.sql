SELECT timeout_ms, count(user_id) AS alerts, count(next_ms) AS returned,
       count(*) FILTER (next_ms - arrival_ms <= 2 * timeout_ms) AS quick_returns,
       count(DISTINCT user_id) FILTER (next_ms IS NOT NULL) AS returning_users
FROM (SELECT unnest([10000, 30000, 60000, 120000, 300000, 900000])::BIGINT AS timeout_ms)
LEFT JOIN user_arrivals ON next_ms IS NULL OR next_ms - arrival_ms > timeout_ms
GROUP BY timeout_ms
