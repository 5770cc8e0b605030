select * exclude (line_text, fields, reason, outcome) from $classified_export_lines where outcome = 'loaded'
