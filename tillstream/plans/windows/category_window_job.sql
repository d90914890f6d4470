SELECT *, 'window[' || window_start || ' - ' || window_end || '] category=' || {text: category}
          || ' count=' || txn_count || ' total=' || {double: total} AS line
FROM (
    SELECT window_start, window_end, category, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
    FROM stamped_messages
    WHERE lateness = 'on_time' AND window_end <= final_watermark
    GROUP BY ALL
)
