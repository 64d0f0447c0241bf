SELECT channel, sum(amount)::BIGINT AS gross_revenue
FROM ${joined_rows}
WHERE amount IS NOT NULL
GROUP BY channel
ORDER BY gross_revenue DESC, channel NULLS LAST
