SELECT strftime(ts, '%Y-%m') AS month, channel, count(*) AS sessions
FROM ${timestamped_sessions}
GROUP BY month, channel
