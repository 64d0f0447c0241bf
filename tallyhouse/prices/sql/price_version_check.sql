SELECT * REPLACE (TIMESTAMP '2023-07-07' AS created_date),
       3 * count(*) OVER (PARTITION BY symbol, trade_date) AS stored_versions
FROM ${append_price_batch}
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST,
             close_price DESC NULLS LAST, volume DESC NULLS LAST
)
