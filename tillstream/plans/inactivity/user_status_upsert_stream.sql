WITH users AS (
    SELECT user_id, count(*) AS txn_count, {cents: sum({exact: amount})} AS total, max(arrival_ms) AS last_activity_ms,
           last(category ORDER BY arrival_ms, record_id) AS last_category,
           max(arrival_ms) + 30000 >= (SELECT max(arrival_ms) FROM txn_records) AS active
    FROM txn_records
    GROUP BY user_id
), gaps AS (
    SELECT user_id, count(*) FILTER (next_ms - arrival_ms > 30000) AS silences FROM user_arrivals GROUP BY user_id
)
SELECT users.*, silences + if(active, 0, 1) AS alerts FROM users JOIN gaps USING (user_id)
