SELECT DISTINCT ON (order_number) *
FROM fact_orders
ORDER BY order_number, loaded_at DESC,
         price_paid, discount, unit_price, order_date, fk_customer, fk_product, fk_order_date
