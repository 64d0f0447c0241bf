WITH events AS (
    SELECT symbol, max(trade_date) AS event_date
    FROM ${dated_fetches}
    WHERE (dividends > 0 AND NOT isnan(dividends)) OR (stock_splits > 0 AND NOT isnan(stock_splits))
    GROUP BY symbol
)
SELECT symbol, event_date, count(*) AS stale_bars, min(trade_date) AS first_stale_date,
       max(trade_date) AS last_stale_date
FROM ${price_incremental_upsert} JOIN events USING (symbol)
WHERE trade_date < event_date AND created_date < event_date
GROUP BY symbol, event_date
