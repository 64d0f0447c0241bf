SELECT sessions, count(*) AS users
FROM (
    SELECT count(*) AS sessions FROM user_session_channel WHERE userid IS NOT NULL GROUP BY userid
)
GROUP BY sessions
