SELECT arrival_ms - (arrival_ms % 3600000 + 3600000) % 3600000 AS hour_start, partition_id,
       count(*) AS messages, count(reason) AS invalid,
       count(*) FILTER (reason IS NULL AND txn_id IS NULL) AS no_txn_id,
       count(*) FILTER (reason IS NULL AND user_id IS NULL) AS no_user,
       count(*) FILTER (reason IS NULL AND category IS NULL) AS no_category,
       count(*) FILTER (reason IS NULL AND amount_defaulted) AS amount_defaulted,
       count(*) FILTER (reason IS NULL AND time_defaulted) AS time_defaulted,
       count(*) FILTER (reason IS NULL AND msg_key IS DISTINCT FROM user_id) AS key_mismatch
FROM decoded_messages
GROUP BY 1, 2
