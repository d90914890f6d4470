WITH outputs AS (
    SELECT 'resend_dedup_stream' AS job, 1 AS transactions, amount AS money
    FROM txn_records
    QUALIFY coalesce(txn_id, '') = '' OR row_number() OVER (PARTITION BY txn_id ORDER BY arrival_ms, record_id) = 1
    UNION ALL
    SELECT 'user_sessions_stream', txn_count, total FROM user_sessions
    UNION ALL
    SELECT 'user_status_upsert_stream', count(*), {cents: sum({exact: amount})}
    FROM txn_records
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT 'window_totals_periodic_stream', count(*), {cents: sum({exact: amount})}
    FROM periodic_records
    WHERE lateness = 'on_time' AND window_end <= final_watermark
    GROUP BY window_start, category
    UNION ALL
    SELECT 'approx_window_users_stream', count(*), NULL FROM periodic_records GROUP BY window_start, category
), jobs (job) AS (
    VALUES ('resend_dedup_stream'), ('user_sessions_stream'), ('user_status_upsert_stream'),
           ('window_totals_periodic_stream'), ('approx_window_users_stream')
), cut AS (
    SELECT floor((min(arrival_ms) + max(arrival_ms)) / 1200000) * 600000 AS cut_ms FROM txn_records
)
SELECT job, (SELECT count(*) FROM txn_records, cut WHERE arrival_ms >= cut_ms) AS resumed_records,
       count(transactions) AS row_count, coalesce(sum(transactions), 0)::BIGINT AS txn_count,
       if(job = 'approx_window_users_stream', NULL, {cents: sum({exact: money})}) AS total
FROM jobs LEFT JOIN outputs USING (job)
GROUP BY job
