WITH placed AS (
    SELECT DISTINCT customer_id, order_number, order_date
    FROM fact_orders JOIN dim_customer ON sk_customer = fk_customer
), pairs AS (
    SELECT conversion_id, sk_product, product_name, coalesce(discount > 0, false) AS discounted,
           EXISTS (SELECT 1 FROM placed p
                   WHERE p.customer_id = dim_customer.customer_id AND p.order_number <> o.order_number
                     AND p.order_date - o.order_date BETWEEN 1 AND 28) AS repeated
    FROM fact_conversions c
    JOIN dim_customer ON sk_customer = c.fk_customer
    JOIN fact_orders o USING (order_number)
    JOIN dim_product ON sk_product = fk_product
    WHERE order_date <= DATE '2023-05-31'
)
SELECT sk_product, product_name, discounted, count(DISTINCT conversion_id) AS conversions,
       count(DISTINCT conversion_id) FILTER (repeated) AS repeaters, repeaters / conversions AS repeat_rate
FROM pairs
GROUP BY sk_product, product_name, discounted
