SELECT * FROM fact_conversions WHERE order_number IS NULL
