SELECT userid, first_channel, max(ts) FILTER (seq = 1) AS first_ts,
       last_channel, max(ts) FILTER (seq_from_end = 1) AS last_ts
FROM ${session_touch_sequence}
GROUP BY userid, first_channel, last_channel
