WITH days AS (
    SELECT sale_year, sale_month, weekofyear(sale_datetime)::INT AS sale_week,
           dayofweek(sale_datetime)::INT AS sale_day, sum(amount) AS sales_revenue
    FROM ({{sales/lines}})
    GROUP BY ALL
)
SELECT * FROM days
QUALIFY rank() OVER (PARTITION BY sale_year, sale_month, sale_week ORDER BY sales_revenue DESC NULLS FIRST) = 1
ORDER BY ALL NULLS LAST
