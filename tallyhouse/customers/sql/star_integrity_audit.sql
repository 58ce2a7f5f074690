WITH buyers AS (
    SELECT order_number, customer_id FROM fact_orders LEFT JOIN dim_customer ON sk_customer = fk_customer
), judged AS (
    SELECT 'fact_orders' AS table_name, order_number AS fact_id, [
        CASE WHEN customer_id IS NULL THEN 'unknown_customer' END,
        CASE WHEN sk_date IS NULL THEN 'unknown_date'
             WHEN order_date IS DISTINCT FROM calendar_date THEN 'date_mismatch' END,
        CASE WHEN sk_product IS NULL THEN 'unknown_product' END,
        CASE WHEN count(*) OVER (PARTITION BY order_number) > 1 THEN 'repeated_order' END,
        CASE WHEN unit_price - discount <> price_paid THEN 'amount_mismatch' END
    ] AS problems
    FROM fact_orders
    LEFT JOIN dim_customer ON sk_customer = fk_customer
    LEFT JOIN dim_product ON sk_product = fk_product
    LEFT JOIN dim_date ON sk_date = fk_order_date
    UNION ALL
    SELECT 'fact_conversions', conversion_id, [
        CASE WHEN customer_id IS NULL THEN 'unknown_customer' END,
        CASE WHEN sk_date IS NULL THEN 'unknown_date'
             WHEN conversion_date IS DISTINCT FROM calendar_date THEN 'date_mismatch' END,
        CASE WHEN order_number IS NOT NULL AND order_number NOT IN (SELECT order_number FROM buyers)
             THEN 'unknown_order' END,
        CASE WHEN EXISTS (SELECT 1 FROM buyers b WHERE b.order_number = f.order_number
                                                   AND b.customer_id <> dim_customer.customer_id)
             THEN 'foreign_order' END
    ]
    FROM fact_conversions f
    LEFT JOIN dim_customer ON sk_customer = fk_customer
    LEFT JOIN dim_date ON sk_date = fk_conversion_date
)
SELECT table_name, fact_id, problem, count(*) AS failing_rows
FROM (SELECT *, unnest(problems) AS problem FROM judged)
WHERE problem IS NOT NULL
GROUP BY ALL
