WITH weeks AS (
    SELECT DISTINCT year_week, dense_rank() OVER (ORDER BY year_week) AS week_no FROM dim_date
), active AS (
    SELECT *, week_no - row_number() OVER (PARTITION BY customer_id ORDER BY week_no) AS island
    FROM ({{customers/weekly_orders}}) JOIN weeks ON year_week = order_week
)
SELECT customer_id, coalesce(sum(total_paid), 0) AS lifetime_revenue, count(*)::INT AS active_weeks,
       min(order_week) AS first_order_week, max(order_week) AS last_order_week, max(streak)::INT AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, island) AS streak FROM active)
GROUP BY ALL
