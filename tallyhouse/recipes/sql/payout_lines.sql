SELECT * FROM bakery_sales WHERE quantity < 0 AND unit_price > 0 OR quantity > 0 AND unit_price < 0
