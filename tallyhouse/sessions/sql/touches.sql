SELECT *,
       EXISTS (FROM session_transaction x WHERE x.sessionid = t.sessionid AND amount IS NOT NULL)
           AS paid,
       row_number() OVER (PARTITION BY userid ORDER BY ts, sessionid, channel NULLS LAST) AS seq
FROM (
    SELECT DISTINCT * FROM ${timed_rows} WHERE userid IS NOT NULL AND ts IS NOT NULL
) t
