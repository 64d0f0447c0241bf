SELECT table_name, observed AS row_count FROM ${source_table_checks}
