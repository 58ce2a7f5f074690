SELECT conversion_id, order_number, paid
FROM fact_conversions
LEFT JOIN (SELECT order_number, sum(price_paid) AS paid FROM fact_orders GROUP BY ALL) USING (order_number)
