SELECT year_month, channel,
       count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (amount IS NOT NULL) AS paid_users,
       ((200 * paid_users + unique_users) // nullif(2 * unique_users, 0)) / 100 AS conversion_rate,
       sum(amount)::BIGINT AS gross_revenue,
       sum(if(NOT refunded, amount, 0))::BIGINT AS net_revenue
FROM ${joined_rows}
GROUP BY year_month, channel
ORDER BY channel NULLS LAST, year_month NULLS LAST
