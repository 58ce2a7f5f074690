SELECT * REPLACE (-discount AS discount), unit_price - discount AS amount_due FROM fact_orders
