-- A value with line feeds spreads its transaction over several lines, none of which has the shape of a transaction.
WITH written AS (
    SELECT {hour_folder: arrival_ms} AS hour_folder, amount, len(string_split(line, chr(10))) AS pieces
    FROM valid_messages
)
SELECT hour_folder, count(*) AS stored, count(*) FILTER (pieces = 1) AS logged,
       coalesce(sum(pieces) FILTER (pieces > 1), 0)::BIGINT AS unreadable,
       {cents: sum({exact: amount})} AS stored_total, {cents: sum({exact: amount}) FILTER (pieces = 1)} AS logged_total
FROM written
GROUP BY hour_folder
