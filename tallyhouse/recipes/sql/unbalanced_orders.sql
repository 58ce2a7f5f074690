SELECT * FROM fact_orders WHERE price_paid <> unit_price - discount
