SELECT *, 'user=' || {text: user_id} || ' category=' || {text: category}
          || ' amount=' || {double: amount} || ' eventTime=' || event_time AS line
FROM decoded_messages
WHERE reason IS NULL
