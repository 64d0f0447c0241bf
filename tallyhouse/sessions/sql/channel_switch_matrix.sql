SELECT first_channel, last_channel, count(*) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY first_channel) AS share
FROM ${first_last_channel}
WHERE userid IS NOT NULL
GROUP BY first_channel, last_channel
