WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY arrival_ms, record_id) AS copy_no
    FROM txn_records
    WHERE txn_id <> ''
)
SELECT txn_id, count(*) AS deliveries, count(DISTINCT (user_id, category, amount, event_time)) AS versions,
       min(record_id) FILTER (copy_no = 1) AS first_record_id, max(arrival_ms) - min(arrival_ms) AS span_ms,
       {cents: sum({exact: amount}) FILTER (copy_no > 1)} AS excess_total
FROM numbered
GROUP BY txn_id
HAVING count(*) > 1
