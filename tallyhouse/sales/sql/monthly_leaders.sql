SELECT article, sale_year, sale_month,
       sum(quantity)::BIGINT AS monthly_quantity,
       sum(amount) AS monthly_sales,
       (rank() OVER (PARTITION BY sale_year, sale_month ORDER BY sum(quantity) DESC NULLS FIRST))::INT AS sales_rank
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY article, sale_year, sale_month
QUALIFY sales_rank <= 3
