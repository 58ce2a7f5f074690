WITH weeks AS ({{customers/numbered_weeks}}), converted AS (
    SELECT customer_id, count(*) AS conversions, min(year_week) AS first_conversion_week,
           last(conversion_channel ORDER BY year_week, conversion_date NULLS LAST, conversion_id) AS latest_channel,
           max(last_no - week_no + 1)::INT AS weeks_observed
    FROM ({{customers/conversions}}) JOIN weeks USING (year_week)
    GROUP BY ALL
), spent AS (
    SELECT * FROM ({{customers/orders}}) JOIN weeks USING (year_week)
)
SELECT converted.*, count(DISTINCT year_week)::INT AS active_weeks, max(year_week) AS last_order_week,
       coalesce(sum(price_paid), 0) AS lifetime_revenue
FROM converted LEFT JOIN spent ON spent.customer_id = converted.customer_id AND year_week >= first_conversion_week
GROUP BY ALL
