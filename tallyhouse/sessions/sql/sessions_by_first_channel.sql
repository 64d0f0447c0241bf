SELECT *, first_value(channel) OVER so_far AS first_channel
FROM ${timed_rows}
WINDOW so_far AS (
    PARTITION BY userid ORDER BY ts NULLS LAST, sessionid NULLS LAST, channel NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
)
