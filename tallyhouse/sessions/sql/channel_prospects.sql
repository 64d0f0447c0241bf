SELECT channel, count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (amount IS NOT NULL) AS paid_users,
       unique_users - paid_users AS prospects
FROM ${joined_rows}
GROUP BY channel
