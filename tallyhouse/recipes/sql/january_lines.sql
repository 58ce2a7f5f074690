SELECT * FROM bakery_sales WHERE sale_date BETWEEN DATE '2022-01-01' AND DATE '2022-01-31'
