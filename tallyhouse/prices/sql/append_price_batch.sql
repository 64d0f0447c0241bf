SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       fetched_at AS created_date
FROM ${dated_fetches}
WHERE trade_date IS NOT NULL
