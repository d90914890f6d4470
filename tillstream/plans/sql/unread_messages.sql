-- The transactions with a user that the newest savepoint had not read.
SELECT *
FROM valid_messages AS m
WHERE user_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM saved_offsets AS o
    WHERE o.savepoint_id = (SELECT max(savepoint_id) FROM saved_offsets)
      AND o.partition_id = m.partition_id AND m.msg_id < o.next_msg_id
)
