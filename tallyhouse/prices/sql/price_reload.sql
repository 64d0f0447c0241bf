-- Only a stored row without a load time, or with one in the future, withstands a reload.
SELECT * EXCLUDE (created_date, fetched, place),
       CASE
           WHEN NOT fetched THEN 'kept'
           WHEN bool_and(fetched) OVER (PARTITION BY symbol, trade_date) THEN 'inserted'
           ELSE 'replaced'
       END AS change
FROM ${ranked_versions}
QUALIFY 1 = row_number() OVER (
    PARTITION BY symbol, trade_date
    ORDER BY NOT fetched AND coalesce(created_date > current_localtimestamp(), true) DESC,
             fetched DESC, place
)
