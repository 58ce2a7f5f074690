SELECT order_number,
       CASE sign(price_paid) WHEN -1 THEN 'refund' WHEN 0 THEN 'free' WHEN 1 THEN 'sale' END AS kind,
       CASE WHEN discount > 0 THEN 1 ELSE 0 END AS had_discount
FROM fact_orders
