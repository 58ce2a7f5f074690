SELECT year(sale_datetime)::INT AS sale_year, month(sale_datetime)::INT AS sale_month, count(*) AS line_count,
       count(DISTINCT ticket_number) AS tickets, sum(quantity)::BIGINT AS units,
       sum(quantity * unit_price::DECIMAL(22, 2)) AS revenue, max(loaded_at) AS last_loaded_at
FROM bakery_sales GROUP BY ALL
