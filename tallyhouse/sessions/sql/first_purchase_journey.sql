WITH touches AS ${touches},
users AS (
    SELECT userid, count(*) AS all_touches, min(seq) FILTER (paid) AS paid_seq
    FROM touches
    GROUP BY userid
)
SELECT u.userid, f.ts AS first_ts, f.channel AS first_channel,
       p.ts AS paid_ts, p.channel AS paid_channel,
       coalesce(paid_seq, all_touches) AS touches,
       (p.ts::DATE - f.ts::DATE)::INT AS days_to_purchase
FROM users u
JOIN touches f ON f.userid = u.userid AND f.seq = 1
LEFT JOIN touches p ON p.userid = u.userid AND p.seq = u.paid_seq
