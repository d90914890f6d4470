WITH pairs AS (
    SELECT savepoint_id AS newer_id, lag(savepoint_id) OVER (ORDER BY savepoint_id) AS previous_id
    FROM (SELECT DISTINCT savepoint_id FROM saved_totals)
    QUALIFY previous_id IS NOT NULL
), newer AS (
    SELECT * FROM pairs JOIN saved_totals ON savepoint_id = newer_id
), older AS (
    SELECT * FROM pairs JOIN saved_totals ON savepoint_id = previous_id
)
SELECT newer_id AS savepoint_id, previous_id, user_id,
       CASE WHEN o.txn_count IS NULL THEN 'added' WHEN n.txn_count IS NULL THEN 'removed'
            WHEN n.txn_count > o.txn_count THEN 'advanced' WHEN n.txn_count < o.txn_count THEN 'regressed'
            ELSE 'altered' END AS status,
       coalesce(n.txn_count, 0) - coalesce(o.txn_count, 0) AS count_change,
       {cents: coalesce(n.total, 0) - coalesce(o.total, 0)} AS total_change
FROM newer AS n FULL JOIN older AS o USING (newer_id, previous_id, user_id)
WHERE n.txn_count IS DISTINCT FROM o.txn_count OR n.total IS DISTINCT FROM o.total
