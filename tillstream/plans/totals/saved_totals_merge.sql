WITH added AS (
    SELECT user_id, count(*) AS new_count, sum({exact: amount}) AS new_total FROM unread_messages GROUP BY user_id
)
SELECT user_id, coalesce(s.txn_count, 0) + coalesce(new_count, 0) AS txn_count,
       {cents: {exact: coalesce(s.total, 0)} + coalesce(new_total, 0)} AS total,
       CASE WHEN s.txn_count IS NULL THEN 'inserted' WHEN new_count IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM newest_totals AS s FULL JOIN added USING (user_id)
