SELECT user_id, last_activity_ms, alert_ms, run_no FROM alert_runs
