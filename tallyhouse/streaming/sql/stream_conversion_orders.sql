SELECT conversion_id, c.order_number, c.loaded_at AS conversion_loaded_at, o.loaded_at AS order_loaded_at,
       order_date AS first_order_date, price_paid AS first_order_price_paid
FROM fact_conversions c
LEFT JOIN fact_orders o
       ON o.order_number = c.order_number
      AND o.loaded_at BETWEEN c.loaded_at - INTERVAL 30 DAYS AND c.loaded_at + INTERVAL 30 DAYS
