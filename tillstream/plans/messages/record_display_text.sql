SELECT record_id,
       'Transaction{txnId=''' || {text: txn_id} || ''', userId=''' || {text: user_id}
       || ''', category=''' || {text: category} || ''', amount=' || {double: amount}
       || ', eventTime=' || event_time || '}' AS line
FROM txn_records
