SELECT * FROM stock_info UNION ALL SELECT * FROM ${append_price_batch}
