WITH active AS ${active_days},
cohorts AS (
    SELECT userid, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_users
    FROM active
    GROUP BY userid
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       date_diff('month', cohort, month)::INT AS months_since,
       count(DISTINCT userid) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM active JOIN cohorts USING (userid)
GROUP BY cohort, month, cohort_users
