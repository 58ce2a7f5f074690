-- The including query supplies the reported weeks as "spine".
WITH term_weeks AS (
    SELECT * RENAME (year_week AS order_week)
    FROM ({{customers/conversion_first_order}}) JOIN spine ON {{customers/is_current_in_week}}
)
SELECT customer_id, first_name, last_name, conversion_id, recurrence, conversion_type, conversion_date,
       conversion_week, conversion_channel, next_conversion_week, COLUMNS('^first_order_'),
       (row_number() OVER numbering)::INT AS week_counter, order_week, grand_total, total_discount,
       coalesce(weekly.total_paid, 0) AS total_paid,
       sum(weekly.total_paid) OVER same_date AS cum_revenue,
       sum(weekly.total_paid) OVER lifetime AS cum_revenue_lifetime,
       nullif(count(had_delivery) OVER same_date, 0) AS loyalty,
       nullif(count(had_delivery) OVER lifetime, 0) AS loyalty_lifetime
FROM term_weeks LEFT JOIN ({{customers/weekly_orders}}) weekly USING (customer_id, order_week)
WINDOW lifetime AS (PARTITION BY customer_id ORDER BY order_week),
       same_date AS (PARTITION BY customer_id, conversion_date ORDER BY order_week),
       numbering AS (PARTITION BY customer_id, conversion_date
                     ORDER BY order_week, first_order_date, first_order_week, first_order_product,
                              first_order_unit_price, first_order_discount, first_order_price_paid)
