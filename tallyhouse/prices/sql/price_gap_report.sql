WITH pairs AS (
    SELECT symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS date_before,
           trade_date AS date_after
    FROM (SELECT DISTINCT symbol, trade_date FROM ${all_price_versions} WHERE trade_date IS NOT NULL)
)
SELECT symbol, date_before, date_after, count(*)::INT AS missing_weekdays
FROM (SELECT *, unnest(range(date_before + 1, date_after, INTERVAL 1 DAY)) AS day FROM pairs)
WHERE isodow(day) <= 5
GROUP BY ALL
