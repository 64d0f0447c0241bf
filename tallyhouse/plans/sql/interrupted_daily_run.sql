SELECT 'name_gender' AS table_name, count(*) AS row_count, 1 AS published_in_attempt
FROM ${name_gender_full_refresh}
UNION ALL SELECT 'stock_info', count(*), 1 FROM ${price_incremental_upsert}
UNION ALL SELECT 'nps', count(*), 2 FROM ${nps_keyed_load}
UNION ALL SELECT 'mau_summary', count(*), 2 FROM ${mau_summary_build}
UNION ALL SELECT 'channel_summary', count(*), 2 FROM ${channel_summary_build}
