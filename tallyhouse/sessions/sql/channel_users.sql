SELECT channel, count(DISTINCT userid) AS users FROM user_session_channel GROUP BY channel
