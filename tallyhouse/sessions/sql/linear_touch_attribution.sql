WITH touches AS ${touches},
shares AS (
    SELECT t.channel, x.amount / count(*) OVER (PARTITION BY p.userid, p.seq) AS share
    FROM touches p
    JOIN (
        SELECT sessionid, sum(amount) AS amount FROM session_transaction GROUP BY sessionid
    ) x USING (sessionid)
    JOIN touches t ON t.userid = p.userid AND t.ts BETWEEN p.ts - INTERVAL 720 HOUR AND p.ts
)
SELECT channel, count(*) AS touches,
       (SELECT coalesce(fsum(share), 0) FROM shares s WHERE s.channel IS NOT DISTINCT FROM t.channel)
           AS credited_revenue
FROM touches t
GROUP BY channel
