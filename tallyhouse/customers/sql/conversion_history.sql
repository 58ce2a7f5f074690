SELECT customer_id, first_name, last_name, conversion_id, conversion_date,
       (row_number() OVER by_date)::INT AS recurrence, conversion_type, conversion_channel,
       lead(conversion_date) OVER by_date AS next_conversion_date, year_week AS conversion_week,
       lead(year_week) OVER by_week AS next_conversion_week, order_number, sk_customer
FROM ({{customers/conversions}})
WINDOW by_date AS (PARTITION BY customer_id ORDER BY conversion_date NULLS LAST, conversion_id),
       by_week AS (PARTITION BY customer_id ORDER BY year_week, conversion_date NULLS LAST, conversion_id)
