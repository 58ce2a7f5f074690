SELECT order_number, count(*) AS order_rows FROM fact_orders GROUP BY ALL HAVING count(*) > 1
