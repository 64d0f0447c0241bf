WITH dated (table_name, day) AS (
    SELECT 'session_timestamp', ts::DATE FROM session_timestamp
    UNION ALL SELECT 'price_history', fetched_at::DATE FROM price_history
    UNION ALL SELECT 'name_gender_files', fetched_at::DATE FROM name_gender_files
    UNION ALL SELECT 'nps_responses', created_at::DATE FROM nps_responses
),
calendar AS (
    SELECT table_name,
           unnest(generate_series(min(day), (SELECT max(day) FROM dated), INTERVAL 1 DAY))::DATE AS day
    FROM dated
    GROUP BY table_name
),
counts AS (
    SELECT table_name, day, count(dated.day) AS row_count
    FROM calendar LEFT JOIN dated USING (table_name, day)
    GROUP BY ALL
),
compared AS (
    SELECT *, (
        SELECT median(row_count)
        FROM (
            SELECT row_count FROM counts earlier
            WHERE earlier.table_name = counts.table_name AND earlier.day < counts.day
              AND row_count > 0
            ORDER BY earlier.day DESC LIMIT 7
        )
    ) AS usual_rows
    FROM counts
)
SELECT *,
       CASE
           WHEN row_count < usual_rows AND row_count * 2 <= usual_rows THEN 'low'
           WHEN row_count > usual_rows AND row_count >= usual_rows * 2 THEN 'high'
           ELSE 'ok'
       END AS status
FROM compared
