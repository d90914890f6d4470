SELECT window_start, window_end, category, txn_count, corrections FROM final_counts
