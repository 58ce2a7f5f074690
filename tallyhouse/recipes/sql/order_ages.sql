SELECT order_number, order_date, (DATE '2023-06-28' - order_date)::INT AS age_days
FROM fact_orders
WHERE age_days >= 0
