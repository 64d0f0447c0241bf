WITH active AS ${active_days}
SELECT d.day AS activity_date,
       count(DISTINCT userid) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT userid) FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT userid) AS users_30d,
       users_1d / users_30d AS stickiness
FROM (SELECT DISTINCT day FROM active) d
JOIN active a ON a.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day
