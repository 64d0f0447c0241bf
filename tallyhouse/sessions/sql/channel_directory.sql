SELECT channel, count(*) AS sessions
FROM user_session_channel
GROUP BY channel
ORDER BY lower(regexp_replace(channel, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z', '', 'g')) NULLS LAST,
         channel
