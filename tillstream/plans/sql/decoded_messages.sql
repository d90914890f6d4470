-- Every message with its fields and, if it is invalid, the reason. The payload is cut into tokens up to the brace
-- that closes its first object. json_valid checks their structure, but it lets NaN and trailing commas pass.
WITH tokenized AS (
    SELECT *, regexp_extract_all(payload, '(?s)"(?:[^"\\]|\\.)*"|[-+.0-9a-zA-Z]+|[^ \t\r\n]') AS all_tokens
    FROM txn_messages
), nested AS (
    SELECT msg_id, place, token,
           sum(CASE WHEN token IN ('{', '[') THEN 1 WHEN token IN ('}', ']') THEN -1 ELSE 0 END) OVER so_far AS depth,
           lead(token) OVER so_far AS next_token, lead(token, 2) OVER so_far AS value
    FROM (SELECT msg_id, unnest(all_tokens) AS token, generate_subscripts(all_tokens, 1) AS place FROM tokenized)
    WINDOW so_far AS (PARTITION BY msg_id ORDER BY place)
), objects AS (
    SELECT msg_id,
           first(token ORDER BY place) = '{'
               AND json_valid(string_agg(token, ' ' ORDER BY place))
               AND bool_and(regexp_matches(token, '^(["{}\[\]:,]|-?[0-9]|(true|false|null)$)'))
               AND NOT bool_or(token = ',' AND next_token IN ('}', ']')) AS well_formed,
           list(token ORDER BY place) FILTER (depth = 1 AND next_token = ':') AS labels,
           list(value ORDER BY place) FILTER (depth = 1 AND next_token = ':') AS first_tokens
    FROM (SELECT * FROM nested QUALIFY place <= min(place) FILTER (depth = 0) OVER (PARTITION BY msg_id))
    GROUP BY msg_id
), members AS (
    SELECT msg_id, [try(label::JSON ->> '$') FOR label IN coalesce(labels, [])] AS names, first_tokens
    FROM objects
    WHERE well_formed
), fields AS (
    SELECT msg_id, names,
           [nullif(list_reverse(first_tokens)[list_position(list_reverse(names), name)], 'null')
            FOR name IN ['txnId', 'userId', 'category', 'amount', 'eventTime']] AS raw
    FROM members
), texts AS (
    SELECT *, [if(starts_with(token, '"'), try(token::JSON ->> '$'), token) FOR token IN raw] AS text FROM fields
), typed AS (
    SELECT msg_id, names, text[1] AS txn_id, text[2] AS user_id, text[3] AS category,
           try_cast(coalesce(text[4], '0') AS DOUBLE) AS amount,
           try_cast(trunc(try_cast(coalesce(text[5], '0') AS DECIMAL(38, 18))) AS BIGINT) AS event_time,
           text[4] IS NULL AS amount_defaulted, text[5] IS NULL AS time_defaulted,
           list_has_any(raw, ['{', '['])
               OR [n FOR n IN text[4:5] IF NOT regexp_full_match(n, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?')] <> []
               OR NOT isfinite(amount) OR event_time IS NULL AS unreadable
    FROM texts
)
SELECT * EXCLUDE (unreadable),
       CASE WHEN regexp_full_match(coalesce(payload, ''), '[ \t\r\n]*') THEN 'empty'
            WHEN names IS NULL THEN 'malformed' WHEN unreadable THEN 'bad_field' END AS reason
FROM txn_messages LEFT JOIN typed USING (msg_id)
