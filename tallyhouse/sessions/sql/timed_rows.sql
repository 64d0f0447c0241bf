SELECT s.userid, s.sessionid, s.channel, t.ts
FROM user_session_channel s
LEFT JOIN session_timestamp t USING (sessionid)
