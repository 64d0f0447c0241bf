SELECT userid, row_number() OVER whole AS seq, sessionid, channel, ts,
       count(*) OVER whole - row_number() OVER whole + 1 AS seq_from_end,
       first_value(channel) OVER whole AS first_channel,
       lag(channel) OVER whole AS previous_channel,
       last_value(channel) OVER whole AS last_channel
FROM ${timed_rows}
WINDOW whole AS (
    PARTITION BY userid ORDER BY ts NULLS LAST, sessionid NULLS LAST, channel NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
