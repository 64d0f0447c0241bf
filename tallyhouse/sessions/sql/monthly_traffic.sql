SELECT strftime(ts, '%Y-%m') AS month, count(*) AS sessions FROM session_timestamp GROUP BY month
