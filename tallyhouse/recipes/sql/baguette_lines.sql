SELECT * FROM bakery_sales WHERE article LIKE '%BAGUETTE%'
