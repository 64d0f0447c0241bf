SELECT userid, sum(amount)::BIGINT AS gross_revenue
FROM ${joined_rows}
GROUP BY userid
ORDER BY gross_revenue DESC NULLS FIRST, userid NULLS LAST
