select * exclude (file_name, line_no, exported_at), $spike_ratio as spike_ratio from $staged_serving_rows
