WITH placed AS (
    SELECT *, reason IS NULL AND user_id IS NOT NULL AS has_line, count(*) OVER () AS waiting,
           row_number() OVER (ORDER BY arrival_ms, msg_id) AS place
    FROM decoded_messages
), cut AS (
    SELECT *, (place - 1) // ((waiting + 7) // 8) + 1 AS commit_no,
           has_line AND place = min(place) FILTER (has_line) OVER (PARTITION BY user_id) AS is_new_user
    FROM placed
)
SELECT commit_no, count(*) AS messages, arg_max(msg_id, place) AS last_msg_id, min(waiting - place) AS remaining,
       count(*) FILTER (has_line) AS line_count, count(*) FILTER (NOT has_line) AS quarantined,
       (sum(count(*) FILTER (is_new_user)) OVER (ORDER BY commit_no))::BIGINT AS state_users,
       {cents: sum(sum({exact: amount}) FILTER (has_line)) OVER (ORDER BY commit_no)} AS state_total
FROM cut
GROUP BY commit_no
