WITH old AS (
    SELECT userid, first_channel, channel AS last_channel, true AS known
    FROM ${session_touch_sequence}
    WHERE ts < TIMESTAMP '2023-05-15'
    QUALIFY seq = max(seq) OVER (PARTITION BY userid)
)
SELECT merged.*,
       CASE WHEN old.known IS NULL THEN 'inserted'
            WHEN merged.first_channel IS DISTINCT FROM old.first_channel
              OR merged.last_channel IS DISTINCT FROM old.last_channel THEN 'updated'
            ELSE 'unchanged' END AS change
FROM ${first_last_channel} merged
LEFT JOIN old ON merged.userid IS NOT DISTINCT FROM old.userid
