-- The distinct committed lines with their kind and values.
WITH lines AS (
    SELECT DISTINCT * FROM sink_lines WHERE NOT starts_with(file_name, '.')
), texts AS (
    SELECT *, 'transaction' AS kind, unnest(regexp_extract(line,
        '(?s)^(user=(.*?) category=(.*) amount=(-?\d+\.\d+(?:E-?\d+)?) eventTime=(-?\d+))$',
        ['whole', 'user_id', 'category', 'amount', 'event_time']))
    FROM lines WHERE sink = 'ingest'
    UNION ALL BY NAME
    SELECT *, 'late' AS kind, unnest(regexp_extract(line,
        '(?s)^(LATE user=(.*?) category=(.*) amount=(-?\d+\.\d+(?:E-?\d+)?) eventTime=(-?\d+))$',
        ['whole', 'user_id', 'category', 'amount', 'event_time']))
    FROM lines WHERE sink = 'late'
    UNION ALL BY NAME
    SELECT *, 'summary' AS kind, unnest(regexp_extract(line,
        '(?s)^(window\[(-?\d+) - (-?\d+)\] category=(.*) count=(-?\d+) total=(-?\d+\.\d+(?:E-?\d+)?))$',
        ['whole', 'window_start', 'window_end', 'category', 'txn_count', 'total']))
    FROM lines WHERE sink = 'windows'
    UNION ALL BY NAME
    SELECT *, 'firing' AS kind, unnest(regexp_extract(line,
        '(?s)^(window\[(-?\d+) - (-?\d+)\] category=(.*) count=(-?\d+))$',
        ['whole', 'window_start', 'window_end', 'category', 'txn_count']))
    FROM lines WHERE sink = 'ontime'
    UNION ALL BY NAME
    SELECT *, 'running' AS kind, unnest(regexp_extract(line,
        '(?s)^(user=(.*) runningCount=(-?\d+) runningTotal=(-?\d+\.\d+(?:E-?\d+)?))$',
        ['whole', 'user_id', 'txn_count', 'total']))
    FROM lines WHERE sink = 'totals'
    UNION ALL BY NAME
    SELECT *, 'activity' AS kind, unnest(regexp_extract(line,
        '(?s)^(activity user=(.*) amount=(-?\d+\.\d+(?:E-?\d+)?))$', ['whole', 'user_id', 'amount']))
    FROM lines WHERE sink = 'activity'
    UNION ALL BY NAME
    SELECT *, 'alert' AS kind, unnest(regexp_extract(line,
        '(?s)^(ALERT inactive user=(.*) \(no transactions for 30s\))$', ['whole', 'user_id']))
    FROM lines WHERE sink = 'activity'
), typed AS (
    SELECT run_id, file_name, line_no, kind, user_id AS printed_user,
           nullif(user_id, 'null') AS user_id, nullif(category, 'null') AS category,
           try_cast(COLUMNS('^(amount|total)$') AS DOUBLE),
           try_cast(COLUMNS('^(event_time|window_start|window_end|txn_count)$') AS BIGINT)
    FROM texts
    WHERE whole <> ''
      AND [n FOR n IN [event_time, window_start, window_end, txn_count]
           IF try_cast(n AS BIGINT) IS NULL AND n <> ''] = []
      AND isfinite(try_cast(coalesce(amount, total, '0') AS DOUBLE))
)
SELECT * REPLACE (coalesce(kind, 'unreadable') AS kind) FROM lines LEFT JOIN typed USING (run_id, file_name, line_no)
