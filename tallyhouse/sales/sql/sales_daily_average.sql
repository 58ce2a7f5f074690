SELECT sale_year, sale_month, day(sale_datetime)::INT AS sale_day, avg(amount) AS average_sales_revenue
FROM ({{sales/lines}})
WHERE sale_year = 2022 AND sale_month = 8
GROUP BY ALL
