SELECT (row_number() OVER (ORDER BY gross_revenue DESC NULLS LAST, userid NULLS LAST))::INT
           AS revenue_rank,
       userid, gross_revenue
FROM ${user_gross_revenue}
ORDER BY revenue_rank
LIMIT 10
