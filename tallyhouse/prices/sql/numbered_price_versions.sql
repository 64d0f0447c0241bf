SELECT * EXCLUDE (fetched, place),
       row_number() OVER (PARTITION BY symbol, trade_date ORDER BY place) AS seq
FROM ${ranked_versions}
WHERE NOT fetched
