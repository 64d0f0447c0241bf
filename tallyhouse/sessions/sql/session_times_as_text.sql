SELECT sessionid, strftime(ts, '%Y-%m-%d %H:%M:%S') AS ts_text FROM session_timestamp
