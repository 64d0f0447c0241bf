WITH monthly AS (
    SELECT symbol, date_trunc('month', trade_date) AS month, count(*) AS trading_days,
           arg_min(open_price, trade_date) AS open_price, max(high_price) AS high_price,
           min(low_price) AS low_price, arg_max(close_price, trade_date) AS close_price,
           sum(volume)::BIGINT AS volume
    FROM ${price_keep_latest}
    WHERE trade_date IS NOT NULL AND COLUMNS('_price') > 0 AND isfinite(COLUMNS('_price'))
    GROUP BY symbol, month
)
SELECT m.symbol, strftime(m.month, '%Y-%m') AS year_month, m.* EXCLUDE (symbol, month),
       m.close_price / earlier.close_price - 1 AS monthly_return
FROM monthly m
LEFT JOIN monthly earlier ON earlier.symbol = m.symbol AND earlier.month = m.month - INTERVAL 1 MONTH
