WITH owners AS (
    SELECT sessionid, min(userid) AS userid,
           min(nullif(translate(trim(channel, ' ' || chr(9)),
               'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')) AS channel
    FROM user_session_channel
    WHERE sessionid IS NOT NULL
    GROUP BY sessionid
)
SELECT o.sessionid, userid, channel,
       (SELECT min(ts) FROM session_timestamp t WHERE t.sessionid = o.sessionid) AS ts,
       count(x.sessionid) AS transactions,
       coalesce(sum(amount), 0)::BIGINT AS gross_amount,
       coalesce(sum(amount) FILTER (NOT refunded), 0)::BIGINT AS net_amount
FROM owners o
LEFT JOIN session_transaction x ON x.sessionid = o.sessionid
GROUP BY o.sessionid, userid, channel
