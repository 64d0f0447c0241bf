WITH keys (table_name, key) AS (
    SELECT 'user_session_channel', [sessionid] FROM user_session_channel
    UNION ALL SELECT 'session_timestamp', [sessionid] FROM session_timestamp
    UNION ALL SELECT 'session_transaction', [sessionid] FROM session_transaction
    UNION ALL SELECT 'price_history', [symbol, bar_time, fetched_at::TEXT] FROM price_history
    UNION ALL SELECT 'stock_info', [symbol, trade_date::TEXT] FROM stock_info
    UNION ALL SELECT 'name_gender_files', [file_id::TEXT] FROM name_gender_files
    UNION ALL SELECT 'nps_responses', [id::TEXT] FROM nps_responses
),
expected AS (
    SELECT unnest([
        'user_session_channel', 'session_timestamp', 'session_transaction', 'price_history',
        'stock_info', 'name_gender_files', 'nps_responses'
    ]) AS table_name
)
SELECT table_name, count(key) AS observed, 1::BIGINT AS minimum, observed >= 1 AS passed,
       count(*) FILTER (list_count(key) < len(key)) AS null_key_rows,
       count(DISTINCT key) FILTER (list_count(key) = len(key)) AS distinct_keys,
       observed - null_key_rows - distinct_keys AS surplus_rows
FROM expected LEFT JOIN keys USING (table_name)
GROUP BY table_name
