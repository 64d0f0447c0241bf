SELECT ['month_channel', 'month', 'channel', 'total'][grouping(year_month, channel) + 1] AS grain,
       year_month, channel,
       count(DISTINCT userid) AS unique_users,
       count(DISTINCT userid) FILTER (amount IS NOT NULL) AS paid_users,
       coalesce(sum(amount), 0)::BIGINT AS gross_revenue,
       coalesce(sum(amount) FILTER (NOT refunded), 0)::BIGINT AS net_revenue
FROM ${joined_rows}
GROUP BY CUBE (year_month, channel)
HAVING count(*) > 0
