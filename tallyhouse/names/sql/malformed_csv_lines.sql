SELECT file_id, source_path, line AS malformed_line FROM ${csv_lines} WHERE NOT is_good
