SELECT * FROM stock_info
