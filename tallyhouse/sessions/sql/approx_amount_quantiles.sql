WITH channels AS (
    SELECT channel, count(*) AS payments, list(amount ORDER BY amount) AS amounts
    FROM ${joined_rows}
    WHERE amount IS NOT NULL
    GROUP BY channel
)
SELECT channel, payments,
       amounts[(payments * 50 + 99) // 100] AS p50,
       amounts[(payments * 90 + 99) // 100] AS p90,
       amounts[(payments * 99 + 99) // 100] AS p99
FROM channels
