WITH payments AS (
    SELECT sessionid, coalesce(amount, 0) AS amount,
           (SELECT count(*) FROM user_session_channel s WHERE s.sessionid = x.sessionid) AS u,
           (SELECT count(*) FROM session_timestamp s WHERE s.sessionid = x.sessionid) AS t
    FROM session_transaction x
)
SELECT CASE WHEN sessionid IS NULL THEN 'no_sessionid'
            WHEN u = 0 THEN 'no_session'
            WHEN t = 0 THEN 'no_timestamp'
            WHEN u * t = 1 THEN 'counted_once'
            ELSE 'multiplied' END AS status,
       count(*) AS transactions,
       sum(amount)::BIGINT AS booked_amount,
       sum(amount * u * t)::BIGINT AS reported_amount,
       reported_amount - booked_amount AS difference
FROM payments
GROUP BY status
