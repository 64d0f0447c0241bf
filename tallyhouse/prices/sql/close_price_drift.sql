SELECT symbol, trade_date, created_date, close_price,
       first_value(close_price) OVER whole AS first_close,
       last_value(close_price) OVER whole AS last_close
FROM ${append_price_batch}
WINDOW whole AS (
    PARTITION BY symbol, trade_date ORDER BY created_date, close_price NULLS LAST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING
)
