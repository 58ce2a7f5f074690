WITH measures AS (
    SELECT customer_id, (DATE '2023-06-28' - max(order_date))::INT AS recency_days,
           count(DISTINCT order_number) AS frequency, coalesce(sum(price_paid), 0) AS monetary
    FROM fact_orders JOIN dim_customer ON sk_customer = fk_customer
    WHERE order_date <= DATE '2023-06-28'
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS monetary_score
FROM measures
