SELECT year_month AS month, count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (amount IS NOT NULL) AS paid_users
FROM ${joined_rows}
GROUP BY year_month
