WITH closes AS (SELECT DISTINCT date_trunc('month', loaded_at)::DATE AS close_month FROM fact_orders),
months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS order_month FROM fact_orders),
known AS (
    SELECT DISTINCT ON (close_month, order_number) close_month AS known_at, order_number, order_date, price_paid
    FROM closes JOIN fact_orders ON date_trunc('month', loaded_at) <= close_month
    ORDER BY loaded_at DESC, price_paid, discount, unit_price, order_date
), books AS (
    SELECT order_month, close_month, count(order_number) AS orders, coalesce(sum(price_paid), 0) AS revenue
    FROM closes CROSS JOIN months
    LEFT JOIN known ON known_at = close_month AND date_trunc('month', order_date)::DATE IS NOT DISTINCT FROM order_month
    GROUP BY ALL
)
SELECT *, orders - lag(orders, 1, 0) OVER by_close AS orders_change,
       revenue - lag(revenue, 1, 0) OVER by_close AS revenue_change
FROM books WINDOW by_close AS (PARTITION BY order_month ORDER BY close_month)
QUALIFY orders_change <> 0 OR revenue_change <> 0
