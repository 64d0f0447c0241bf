-- Stored and fetched bars; of any two versions of a bar, the one with the lower place wins.
SELECT *,
       row_number() OVER (
           PARTITION BY symbol, trade_date
           ORDER BY created_date DESC NULLS FIRST, fetched DESC,
                    open_price DESC NULLS LAST, high_price DESC NULLS LAST,
                    low_price DESC NULLS LAST, close_price DESC NULLS LAST, volume DESC NULLS LAST
       ) AS place
FROM (
    SELECT *, false AS fetched FROM stock_info
    UNION ALL
    SELECT *, true FROM ${append_price_batch}
)
