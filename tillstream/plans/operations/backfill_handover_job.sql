WITH cut AS (
    SELECT floor((min(arrival_ms) + max(arrival_ms)) / 2) AS cut_ms FROM txn_messages
), handover AS (
    SELECT max(arrival_ms) AS clock_ms, max(event_time) FILTER (reason IS NULL) - 5000 AS closed_ms
    FROM decoded_messages, cut
    WHERE arrival_ms <= cut_ms
), written AS (
    SELECT window_end <= closed_ms AS in_batch, 'windows' AS sink,
           'window[' || window_start || ' - ' || window_end || '] category=' || {text: category}
           || ' count=' || txn_count || ' total=' || {double: total} AS line
    FROM handover, (
        SELECT window_start, window_end, category, count(*) AS txn_count, {cents: sum({exact: amount})} AS total
        FROM stamped_messages
        WHERE lateness = 'on_time' AND window_end <= final_watermark
        GROUP BY ALL
    )
    UNION ALL
    SELECT coalesce(arrival_ms <= clock_ms, window_end <= closed_ms), sink, line FROM late_data_lines, handover
    UNION ALL
    SELECT arrival_ms <= clock_ms, 'activity', 'activity user=' || user_id || ' amount=' || {double: amount}
    FROM valid_messages, handover
    WHERE user_id IS NOT NULL
    UNION ALL
    SELECT arrival_ms + 30000 < clock_ms, 'activity', 'ALERT inactive user=' || user_id || ' (no transactions for 30s)'
    FROM valid_messages, handover
    WHERE user_id IS NOT NULL
    QUALIFY (lead(arrival_ms) OVER (PARTITION BY user_id ORDER BY arrival_ms, msg_id) - arrival_ms > 30000) IS NOT FALSE
)
SELECT if(in_batch, 'batch', 'stream') AS phase, sink, line FROM written
