SELECT ticket_number, article, amount::DECIMAL(38, 2) AS revenue,
       100 / nullif(unit_price, 0)::DOUBLE AS units_per_100
FROM ({{sales/lines}})
