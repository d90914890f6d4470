SELECT category, lateness, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
FROM stamped_records
GROUP BY category, lateness
