SELECT user_id, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM txn_records
WHERE user_id IS NOT NULL
GROUP BY user_id
