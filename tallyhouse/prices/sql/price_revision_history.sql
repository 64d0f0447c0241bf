WITH fetches AS (
    SELECT *, {o: open_price, h: high_price, l: low_price, c: close_price, v: volume} AS bar
    FROM ${ranked_versions}
    WHERE fetched
    QUALIFY place = min(place) OVER (PARTITION BY symbol, trade_date, created_date)
),
changes AS (
    SELECT * FROM fetches
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY symbol, trade_date ORDER BY created_date)
)
SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume,
       (row_number() OVER in_time)::INT AS revision,
       created_date AS valid_from, lead(created_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY symbol, trade_date ORDER BY created_date)
