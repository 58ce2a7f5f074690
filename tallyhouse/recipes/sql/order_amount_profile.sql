WITH cells AS (
    SELECT unnest(['unit_price', 'discount', 'price_paid']) AS column_name,
           unnest([unit_price::DOUBLE, discount, price_paid]) AS value
    FROM (SELECT 1) LEFT JOIN fact_orders ON true
)
{{salary/numeric_figures}}
