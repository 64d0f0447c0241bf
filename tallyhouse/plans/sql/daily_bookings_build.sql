SELECT day, count(amount) AS payments, sum(amount)::BIGINT AS amount
FROM (
    SELECT (SELECT min(ts)::DATE FROM session_timestamp t WHERE t.sessionid = x.sessionid) AS day,
           amount
    FROM session_transaction x
)
GROUP BY day
