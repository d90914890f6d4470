SELECT run_no, sink, line FROM late_data_runs
