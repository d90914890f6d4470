SELECT msg_id, partition_id, payload, reason FROM decoded_messages WHERE reason IS NOT NULL
