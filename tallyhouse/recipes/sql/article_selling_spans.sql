SELECT article, min(sale_date) AS first_sold, max(sale_date) AS last_sold FROM bakery_sales GROUP BY ALL
