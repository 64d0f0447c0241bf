SELECT symbol, count(*) AS loaded_rows, count(*) - count(created_date) AS defaulted_rows,
       0::BIGINT AS unstamped_rows, max(created_date) AS newest_supplied
FROM stock_info
GROUP BY symbol
