WITH best AS (
    SELECT * FROM ${ranked_versions}
    QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date, fetched)
)
SELECT symbol, trade_date,
       CASE WHEN s.place IS NULL THEN 'insert'
            WHEN s.place < f.place THEN 'ignore'
            WHEN (s.open_price, s.high_price, s.low_price, s.close_price, s.volume)
                 IS NOT DISTINCT FROM
                 (f.open_price, f.high_price, f.low_price, f.close_price, f.volume) THEN 'restamp'
            ELSE 'update' END AS action,
       s.close_price AS stored_close, f.close_price AS fetched_close
FROM (FROM best WHERE fetched) f
LEFT JOIN (FROM best WHERE NOT fetched) s USING (symbol, trade_date)
