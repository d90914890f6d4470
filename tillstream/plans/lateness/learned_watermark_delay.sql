WITH needs AS (
    SELECT category, greatest(coalesce(peak - window_end + 1, 0), 0) AS need,
           2 * arrival_ms <= (SELECT min(arrival_ms) + max(arrival_ms) FROM txn_records) AS training
    FROM stamped_records
), covered AS (
    SELECT *, 100 * count(*) FILTER (training) OVER (PARTITION BY category ORDER BY need)
                  >= 95 * count(*) FILTER (training) OVER (PARTITION BY category) AS enough
    FROM needs
), learned AS (
    SELECT *, coalesce(min(need) FILTER (training AND enough) OVER (PARTITION BY category), 5000) AS delay_ms
    FROM covered
)
SELECT category, count(*) FILTER (training) AS train_count, count(*) FILTER (NOT training) AS test_count, delay_ms,
       count(*) FILTER (NOT training AND need <= delay_ms) AS on_time_learned,
       count(*) FILTER (NOT training AND need <= 5000) AS on_time_default
FROM learned
GROUP BY category, delay_ms
