WITH weeks AS ({{customers/week_spine}}), members AS (
    SELECT customer_id, min(year_week) AS cohort_week
    FROM ({{customers/conversions}}) JOIN weeks USING (year_week)
    GROUP BY ALL
), cohort_weeks AS (
    SELECT cohort_week, year_week, count(DISTINCT customer_id) AS cohort_size,
           count(DISTINCT customer_id) FILTER (order_number IS NOT NULL) AS active_customers,
           coalesce(sum(price_paid), 0) AS revenue
    FROM members
    JOIN weeks ON year_week >= cohort_week
    LEFT JOIN ({{customers/orders}}) USING (customer_id, year_week)
    GROUP BY ALL
)
SELECT cohort_week, (row_number() OVER ageing)::INT AS week_counter, cohort_size, active_customers,
       active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER ageing)::DOUBLE / cohort_size AS cum_revenue_per_customer
FROM cohort_weeks
WINDOW ageing AS (PARTITION BY cohort_week ORDER BY year_week)
