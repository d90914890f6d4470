SELECT {hour_folder: arrival_ms} AS hour_folder,
       count(*) FILTER (reason IS NULL) AS logged, logged AS stored, count(reason) AS quarantined,
       {cents: sum({exact: if(reason IS NULL, amount, 0)})} AS total
FROM decoded_messages
GROUP BY 1
