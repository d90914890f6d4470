SELECT sink, line FROM late_data_lines
