SELECT * FROM ${top_users_by_revenue} WHERE gross_revenue IS NOT NULL ORDER BY revenue_rank
