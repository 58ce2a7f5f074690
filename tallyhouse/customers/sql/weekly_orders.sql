SELECT customer_id, year_week AS order_week, 1 AS had_delivery, sum(unit_price) AS grand_total,
       sum(discount) AS total_discount, sum(price_paid) AS total_paid
FROM ({{customers/orders}})
GROUP BY ALL
