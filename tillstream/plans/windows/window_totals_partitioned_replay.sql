WITH placed AS (
    SELECT *, row_number() OVER (ORDER BY arrival_ms, msg_id) AS place, {ten_seconds: event_time} AS window_start
    FROM valid_messages
), passed AS (
    SELECT w.window_start, p.partition_id, min(p.place) AS place
    FROM (SELECT DISTINCT window_start FROM placed) AS w
    JOIN placed AS p ON p.event_time - 5000 >= w.window_start + 10000
    GROUP BY ALL
), closed AS (
    SELECT window_start, max(place) AS closing_place
    FROM passed
    GROUP BY window_start
    HAVING count(*) = (SELECT count(DISTINCT partition_id) FROM placed)
)
SELECT window_start, window_start + 10000 AS window_end, category,
       count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM placed JOIN closed USING (window_start)
WHERE place < closing_place
GROUP BY window_start, category
