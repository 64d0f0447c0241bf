WITH visits AS (
    SELECT *, min(ts) OVER (PARTITION BY userid) AS first_ts
    FROM ${joined_rows}
    WHERE userid IS NOT NULL AND ts IS NOT NULL
),
revenue AS (
    SELECT strftime(first_ts, '%Y-%m') AS cohort_month,
           date_diff('month', first_ts, ts)::INT AS months_since,
           coalesce(sum(amount) FILTER (NOT refunded), 0)::BIGINT AS net_revenue
    FROM visits
    GROUP BY ALL
)
SELECT cohort_month, months_since, net_revenue, active_users, cohort_users,
       sum(net_revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_users
           AS lifetime_value
FROM revenue JOIN ${cohort_retention} USING (cohort_month, months_since)
