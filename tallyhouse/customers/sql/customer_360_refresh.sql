WITH early_orders AS (
    SELECT * FROM fact_orders WHERE loaded_at < TIMESTAMP '2023-06-01'
), early_conversions AS (
    SELECT * FROM fact_conversions WHERE loaded_at < TIMESTAMP '2023-06-01'
), starting AS (
    WITH fact_orders AS (SELECT * FROM early_orders),
         fact_conversions AS (SELECT * FROM early_conversions),
         spine AS (SELECT DISTINCT year_week FROM dim_date WHERE calendar_date <= DATE '2023-05-31')
    SELECT * FROM ({{customers/lifecycle_rows}})
), refreshed AS ({{customers/customer_360_view}})
SELECT *, false AS changed FROM (SELECT * FROM refreshed INTERSECT SELECT * FROM starting)
UNION ALL
SELECT *, true FROM (SELECT * FROM refreshed EXCEPT SELECT * FROM starting)
