SELECT user_id, txn_count, total FROM saved_totals WHERE savepoint_id = (SELECT max(savepoint_id) FROM saved_offsets)
