SELECT strftime(ts, '%Y-%m') AS month, count(DISTINCT userid) AS mau
FROM user_session_channel JOIN session_timestamp USING (sessionid)
GROUP BY month
