SELECT channel,
       ((200 * paid_users + unique_users) // nullif(2 * unique_users, 0)) / 100 AS conversion_rate
FROM ${channel_prospects}
