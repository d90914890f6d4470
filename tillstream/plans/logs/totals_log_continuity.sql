SELECT *, CASE WHEN running_count = 1 THEN 'reset' WHEN running_count <= previous_count THEN 'replay' ELSE 'gap' END
              AS problem
FROM (
    SELECT run_id, file_name, line_no, printed_user AS user_id,
           lag(txn_count) OVER (PARTITION BY run_id, printed_user ORDER BY modified_ms, file_name, line_no)
               AS previous_count,
           txn_count AS running_count
    FROM parsed_lines
    WHERE kind = 'running'
)
WHERE running_count <> previous_count::HUGEINT + 1
