SELECT record_id, watermark, window_start, window_end, lateness FROM stamped_records
