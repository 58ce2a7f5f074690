SELECT article, sale_year, sale_month, count(*) AS line_count, sum(quantity)::BIGINT AS monthly_quantity,
       sum(amount) AS monthly_sales, count(*) FILTER (loaded_at >= TIMESTAMP '2022-09-01') AS added_lines
FROM ({{sales/lines}})
WHERE sale_datetime IS NOT NULL
GROUP BY ALL
