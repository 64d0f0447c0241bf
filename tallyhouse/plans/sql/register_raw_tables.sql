SELECT * FROM user_session_channel
