SELECT * EXCLUDE (trade_date) FROM ${dated_fetches} WHERE trade_date IS NULL
