WITH RECURSIVE links AS (
    SELECT DISTINCT a.userid, b.userid AS partner
    FROM user_session_channel a JOIN user_session_channel b USING (sessionid)
    WHERE a.userid <> b.userid
),
reached (userid, origin) AS (
    SELECT userid, userid FROM user_session_channel WHERE userid IS NOT NULL
    UNION
    SELECT partner, origin FROM reached JOIN links USING (userid) WHERE origin < partner
)
SELECT userid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY userid
