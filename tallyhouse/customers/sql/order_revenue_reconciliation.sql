WITH converted AS (
    SELECT customer_id, min(year_week) AS first_week FROM ({{customers/conversions}}) GROUP BY ALL
), judged AS (
    SELECT year_week AS order_week, price_paid,
           CASE WHEN sk_date IS NULL THEN 'unknown_date'
                WHEN sk_customer IS NULL THEN 'unknown_customer'
                WHEN year_week NOT IN ({{customers/week_spine}}) THEN 'after_cutoff'
                WHEN first_week IS NULL THEN 'never_converted'
                WHEN year_week < first_week THEN 'before_conversion'
                ELSE 'counted' END AS bucket
    FROM fact_orders
    LEFT JOIN dim_date ON sk_date = fk_order_date
    LEFT JOIN dim_customer ON sk_customer = fk_customer
    LEFT JOIN converted USING (customer_id)
)
SELECT order_week, bucket, count(*) AS order_rows, coalesce(sum(price_paid), 0) AS total_paid
FROM judged
GROUP BY ALL
