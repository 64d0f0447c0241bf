SELECT symbol,
       CASE WHEN trade_date IS NULL THEN 'bad_date'
            WHEN (isfinite(open_price) AND isfinite(high_price)
                  AND isfinite(low_price) AND isfinite(close_price)) IS NOT TRUE THEN 'missing_price'
            WHEN least(open_price, high_price, low_price, close_price) <= 0 THEN 'nonpositive_price'
            WHEN open_price NOT BETWEEN low_price AND high_price
              OR close_price NOT BETWEEN low_price AND high_price THEN 'bad_range'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume'
            ELSE 'ok' END AS status,
       count(*) AS bars, max(fetched_at) AS last_fetched_at
FROM ${dated_fetches}
GROUP BY symbol, status
