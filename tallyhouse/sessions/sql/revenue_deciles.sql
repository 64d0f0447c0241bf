WITH payers AS (
    SELECT gross_revenue AS revenue,
           1 + 10 * (row_number() OVER (ORDER BY gross_revenue DESC, userid) - 1)
               // count(*) OVER () AS decile
    FROM ${user_gross_revenue}
    WHERE userid IS NOT NULL AND gross_revenue IS NOT NULL
)
SELECT decile::INT AS decile, count(*) AS users, sum(revenue)::BIGINT AS gross_revenue,
       min(revenue) AS min_revenue, max(revenue) AS max_revenue,
       sum(sum(revenue)) OVER (ORDER BY decile) / nullif(sum(sum(revenue)) OVER (), 0)
           AS cumulative_share
FROM payers
GROUP BY decile
