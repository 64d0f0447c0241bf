SELECT channel, sum(if(NOT refunded, amount, 0)) / nullif(sum(amount), 0) AS kept_share
FROM ${joined_rows}
WHERE amount IS NOT NULL
GROUP BY channel
