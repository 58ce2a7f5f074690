SELECT sale_date, count(*) AS line_count, count(article) AS named_lines FROM bakery_sales GROUP BY ALL
