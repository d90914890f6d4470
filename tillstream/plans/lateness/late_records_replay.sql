SELECT record_id, arrival_ms, txn_id, user_id, category, amount, event_time,
       'LATE user=' || {text: user_id} || ' category=' || {text: category}
       || ' amount=' || {double: amount} || ' eventTime=' || event_time AS line
FROM stamped_records
WHERE lateness = 'too_late'
