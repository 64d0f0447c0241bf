SELECT userid, count(*) AS rows_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM user_session_channel
WHERE userid IS NOT NULL
GROUP BY userid
QUALIFY rows_estimate * 1000 >= total_rows
