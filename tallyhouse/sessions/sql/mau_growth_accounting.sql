WITH active AS (SELECT DISTINCT userid, month FROM ${active_days}),
months AS (
    SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM active
),
standing AS (
    SELECT m.month, a.userid,
           bool_or(a.month = m.month) AS is_active,
           bool_or(a.month = m.month - INTERVAL 1 MONTH) AS was_active,
           bool_or(a.month < m.month) AS is_known
    FROM months m JOIN active a ON a.month <= m.month
    GROUP BY m.month, a.userid
)
SELECT strftime(month, '%Y-%m') AS month,
       count(*) FILTER (is_active) AS mau,
       count(*) FILTER (NOT is_known) AS new_users,
       count(*) FILTER (is_active AND was_active) AS retained_users,
       count(*) FILTER (is_active AND is_known AND NOT was_active) AS returning_users,
       count(*) FILTER (was_active AND NOT is_active) AS lost_users
FROM standing
GROUP BY standing.month
