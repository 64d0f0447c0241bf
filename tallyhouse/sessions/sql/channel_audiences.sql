SELECT DISTINCT channel, userid FROM user_session_channel WHERE userid IS NOT NULL
