SELECT year_month AS month, sum(if(NOT refunded, amount, 0))::BIGINT AS net_revenue
FROM ${joined_rows}
WHERE amount IS NOT NULL
GROUP BY year_month
