SELECT order_number,
       (sign(part) * sign(whole) * ((200 * abs(part) + abs(whole)) // nullif(2 * abs(whole), 0)))::DECIMAL(38, 0)
           AS discount_percentage
FROM (SELECT order_number, (discount * 100)::BIGINT AS part, (unit_price * 100)::BIGINT AS whole FROM fact_orders)
