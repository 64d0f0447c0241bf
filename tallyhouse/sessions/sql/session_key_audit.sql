WITH counts AS (
    SELECT coalesce(u, 0) AS u, coalesce(t, 0) AS t, coalesce(x, 0) AS x
    FROM (SELECT sessionid, count(*) AS u FROM user_session_channel GROUP BY ALL)
    FULL JOIN (SELECT sessionid, count(*) AS t FROM session_timestamp GROUP BY ALL)
        USING (sessionid)
    FULL JOIN (SELECT sessionid, count(*) AS x FROM session_transaction GROUP BY ALL)
        USING (sessionid)
    WHERE sessionid IS NOT NULL
)
SELECT CASE u WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS user_rows,
       CASE t WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS timestamp_rows,
       CASE x WHEN 0 THEN 'none' WHEN 1 THEN 'one' ELSE 'many' END AS transaction_rows,
       count(*) AS sessions,
       sum(if(t = 0, u, u * t * greatest(x, 1)))::BIGINT AS joined_rows
FROM counts
GROUP BY ALL
