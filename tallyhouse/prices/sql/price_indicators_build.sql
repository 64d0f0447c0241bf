WITH returns AS (
    SELECT symbol, trade_date, close_price,
           close_price / lag(close_price) OVER in_time - 1 AS daily_return,
           row_number() OVER in_time AS place,
           close_price / max(close_price) OVER in_time - 1 AS drawdown
    FROM ${price_incremental_upsert}
    WHERE trade_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    WINDOW in_time AS (PARTITION BY symbol ORDER BY trade_date)
)
SELECT symbol, trade_date, close_price, daily_return,
       CASE WHEN place >= 20 THEN avg(close_price) OVER recent END AS average_20,
       CASE WHEN place >= 21 THEN stddev_samp(daily_return) OVER recent END AS volatility_20,
       drawdown
FROM returns
WINDOW recent AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING)
