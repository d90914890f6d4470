SELECT user_id, first_ms, last_activity_ms, alert_ms, txn_count, total FROM user_sessions
