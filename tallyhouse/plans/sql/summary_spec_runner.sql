WITH inputs (checked_table, observed) AS (
    SELECT 'user_session_channel', count(*) FROM user_session_channel
    UNION ALL
    SELECT 'session_timestamp', count(*) FROM session_timestamp
),
outputs (summary_name, observed) AS (
    SELECT 'channel_summary', count(*) FROM ${channel_summary_build}
    UNION ALL
    SELECT 'mau_summary', count(*) FROM ${mau_summary_build}
),
checks AS (
    SELECT unnest(['channel_summary', 'mau_summary']) AS summary_name, 'input' AS phase, *
    FROM inputs
    UNION ALL
    SELECT summary_name, 'output', 'temp_' || summary_name,
           if((SELECT min(observed) FROM inputs) >= 1, observed, NULL)
    FROM outputs
)
SELECT *, 1::BIGINT AS minimum, coalesce(observed >= 1, false) AS passed,
       bool_and(passed) OVER (PARTITION BY summary_name) AS published
FROM checks
