SELECT order_number, coalesce(discount, 0) AS discount, coalesce(price_paid, 0) AS price_paid FROM fact_orders
