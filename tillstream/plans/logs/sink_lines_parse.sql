SELECT run_id, file_name, line_no, kind,
       user_id, category, amount, event_time, window_start, window_end, txn_count, total
FROM parsed_lines
