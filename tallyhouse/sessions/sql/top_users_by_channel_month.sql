SELECT year_month, channel,
       (row_number() OVER (PARTITION BY year_month, channel ORDER BY sum(amount) DESC, userid))::INT
           AS revenue_rank,
       userid, sum(amount)::BIGINT AS gross_revenue
FROM ${joined_rows}
WHERE userid IS NOT NULL AND amount IS NOT NULL
GROUP BY year_month, channel, userid
QUALIFY revenue_rank <= 10
