WITH ends AS ${first_last_channel},
credits AS (
    SELECT userid, 'first' AS touch, first_channel AS channel FROM ends
    UNION ALL
    SELECT userid, 'last', last_channel FROM ends
)
SELECT touch, credits.channel,
       count(DISTINCT userid) AS users,
       count(DISTINCT userid) FILTER (amount IS NOT NULL) AS paid_users,
       coalesce(sum(amount), 0)::BIGINT AS gross_revenue,
       coalesce(sum(amount) FILTER (NOT refunded), 0)::BIGINT AS net_revenue
FROM credits JOIN ${joined_rows} USING (userid)
GROUP BY touch, credits.channel
