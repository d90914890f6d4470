-- The lines of the late-data job, each with the run that writes it when a second run takes over halfway.
WITH cut AS (
    SELECT min(arrival_ms) + max(arrival_ms) AS doubled FROM txn_messages
), first_run AS (
    SELECT max(event_time) - 5000 AS reached FROM valid_messages WHERE 2 * arrival_ms <= (SELECT doubled FROM cut)
)
SELECT if(coalesce(2 * arrival_ms <= (SELECT doubled FROM cut), window_end <= (SELECT reached FROM first_run)),
          1, 2)::BIGINT AS run_no,
       sink, line
FROM late_data_lines
