SELECT msg_id, user_id, txn_count IS NOT NULL AS restored,
       coalesce(txn_count, 0) + count(*) OVER so_far AS running_count,
       {cents: {exact: coalesce(total, 0)} + sum({exact: amount}) OVER so_far} AS running_total
FROM unread_messages LEFT JOIN newest_totals USING (user_id)
WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_ms, msg_id)
