WITH paid AS (
    SELECT channel, year(ts) * 12 + month(ts) - 1 AS month, amount
    FROM ${joined_rows}
    WHERE ts IS NOT NULL AND amount IS NOT NULL
),
grid AS (
    SELECT channel, unnest((SELECT generate_series(min(month), max(month)) FROM paid)) AS month
    FROM (SELECT DISTINCT channel FROM paid)
),
history AS (
    SELECT channel, month, sum(amount) AS revenue
    FROM (FROM paid UNION ALL SELECT *, 0 FROM grid)
    GROUP BY channel, month
),
lines AS (
    SELECT channel, avg(month) AS middle, avg(revenue) AS level,
           if(count(*) = 1, 0, regr_slope(revenue, month)) AS slope,
           max(month) + unnest([1, 2, 3]) AS ahead
    FROM history
    GROUP BY channel
)
SELECT channel, printf('%04d-%02d', ahead // 12, ahead % 12 + 1) AS year_month,
       level + slope * (ahead - middle) AS forecast_revenue
FROM lines
