WITH published AS (
    SELECT nullif(count(*), 0) AS visible_rows, sum(mau)::BIGINT AS total_mau,
           max(month) AS last_month
    FROM ${monthly_active_users}
)
SELECT 1 AS attempt, 'yyyy-MM' AS pattern,
       if(visible_rows IS NULL, 'check_failed', 'published') AS outcome, *
FROM published
UNION ALL SELECT 2, 'yyyy-mm', 'refused', * FROM published
UNION ALL SELECT 3, 'YYYY-MM', 'refused', * FROM published
