SELECT * FROM user_session_channel JOIN session_timestamp USING (sessionid)
