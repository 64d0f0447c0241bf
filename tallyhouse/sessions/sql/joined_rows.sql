SELECT s.userid, s.sessionid, s.channel, ts, strftime(ts, '%Y-%m') AS year_month, refunded, amount
FROM user_session_channel s
LEFT JOIN (FROM session_timestamp LEFT JOIN session_transaction USING (sessionid)) USING (sessionid)
