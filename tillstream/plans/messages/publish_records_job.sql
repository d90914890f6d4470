SELECT record_id, user_id AS msg_key,
       '{"txnId":' || {text: to_json(txn_id)::VARCHAR} || ',"userId":' || {text: to_json(user_id)::VARCHAR}
       || ',"category":' || {text: to_json(category)::VARCHAR} || ',"amount":' || {double: amount}
       || ',"eventTime":' || event_time || '}' AS payload
FROM txn_records
