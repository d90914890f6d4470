SELECT a.user_id, a.arrival_ms AS last_activity_ms, a.arrival_ms + 30000 AS alert_ms,
       count(*) AS hidden_count, {cents: sum({exact: r.amount})} AS hidden_total, min(r.arrival_ms) AS known_ms
FROM user_arrivals AS a
JOIN txn_records AS r
  ON r.user_id = a.user_id AND r.arrival_ms > a.arrival_ms + 30000
 AND r.event_time > a.arrival_ms AND r.event_time <= a.arrival_ms + 30000
WHERE a.next_ms - a.arrival_ms > 30000
GROUP BY a.user_id, a.arrival_ms
