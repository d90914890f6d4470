SELECT field_name, count(*) AS messages, min(arrival_ms) AS first_ms, max(arrival_ms) AS last_ms,
       regexp_full_match(field_name, '[a-zA-Z]+')
           AND lower(field_name) IN ('txnid', 'userid', 'category', 'amount', 'eventtime') AS wrong_case
FROM (SELECT arrival_ms, unnest(list_distinct(names)) AS field_name FROM decoded_messages WHERE reason IS NULL)
WHERE field_name NOT IN ('txnId', 'userId', 'category', 'amount', 'eventTime')
GROUP BY field_name
