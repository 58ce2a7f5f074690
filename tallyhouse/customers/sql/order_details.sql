SELECT customer_id, order_number, order_date, year_week AS order_week, product_name AS order_product,
       unit_price AS order_unit_price, discount AS order_discount, price_paid AS order_price_paid, fk_customer
FROM ({{customers/orders}}) JOIN dim_product ON sk_product = fk_product
