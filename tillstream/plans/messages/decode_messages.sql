SELECT msg_id, txn_id, user_id, category, amount, event_time FROM decoded_messages WHERE reason IS NULL
