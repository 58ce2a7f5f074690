SELECT article, sale_year, sale_month, sum(amount) AS sales_revenue
FROM ({{sales/lines}})
GROUP BY article, sale_year, sale_month
QUALIFY sales_revenue IS NOT DISTINCT FROM min(sales_revenue) OVER (PARTITION BY sale_year, sale_month)
