WITH months AS (
    SELECT article, sale_year, sale_month, coalesce(sum(quantity), 0)::BIGINT AS units,
           coalesce(sum(amount), 0) AS revenue
    FROM ({{sales/lines}})
    WHERE article IS NOT NULL AND sale_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, p.units AS prior_units, p.revenue AS prior_revenue,
       CASE WHEN p.revenue > 0 THEN (m.revenue - p.revenue)::DOUBLE / p.revenue END AS revenue_growth
FROM months m
LEFT JOIN months p ON p.article = m.article AND p.sale_month = m.sale_month AND p.sale_year = m.sale_year - 1
