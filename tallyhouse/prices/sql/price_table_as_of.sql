SELECT * EXCLUDE (fetched, place)
FROM ${ranked_versions}
WHERE created_date <= TIMESTAMP '2023-06-06'
QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date)
