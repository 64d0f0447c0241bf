SELECT * FROM ${raw_row_counts}
WHERE table_name IN ('user_session_channel', 'session_timestamp', 'session_transaction')
