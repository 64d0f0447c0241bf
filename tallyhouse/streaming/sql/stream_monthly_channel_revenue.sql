SELECT year_month, channel, count(*) AS payments, count(DISTINCT userid) AS paid_users,
       sum(amount)::BIGINT AS gross_revenue, sum(if(NOT refunded, amount, 0))::BIGINT AS net_revenue
FROM ${joined_rows}
WHERE amount IS NOT NULL
GROUP BY year_month, channel
