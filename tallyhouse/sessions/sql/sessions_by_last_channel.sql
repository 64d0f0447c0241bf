SELECT *, last_value(channel) OVER remaining AS last_channel
FROM ${timed_rows}
WINDOW remaining AS (
    PARTITION BY userid ORDER BY ts NULLS LAST, sessionid NULLS LAST, channel NULLS LAST
    ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
)
