WITH matched AS (
    SELECT *, coalesce(ts < TIMESTAMP '2023-05-15', false) AS is_old
    FROM user_session_channel JOIN session_timestamp USING (sessionid)
)
SELECT strftime(ts, '%Y-%m') AS month,
       if(bool_or(is_old), count(DISTINCT userid) FILTER (is_old), NULL) AS mau_before,
       count(DISTINCT userid) AS mau,
       bool_or(NOT is_old) AS rebuilt
FROM matched
GROUP BY month
