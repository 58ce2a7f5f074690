WITH weeks AS ({{customers/week_spine}}), reported AS (
    SELECT * FROM ({{customers/conversions}}) JOIN weeks USING (year_week)
), weekly_last AS (
    SELECT DISTINCT ON (customer_id, year_week) customer_id, year_week, conversion_id
    FROM reported
    ORDER BY conversion_date DESC NULLS FIRST, conversion_id DESC
), credited AS (
    SELECT conversion_id, count(*) AS credited_rows, sum(price_paid) AS paid
    FROM ({{customers/orders}}) JOIN weeks USING (year_week) ASOF JOIN weekly_last USING (customer_id, year_week)
    GROUP BY ALL
)
SELECT conversion_channel, conversion_type, count(*) AS conversions, count(DISTINCT customer_id) AS customers,
       coalesce(sum(credited_rows), 0)::BIGINT AS order_rows, coalesce(sum(paid), 0) AS revenue,
       revenue::DOUBLE / conversions AS revenue_per_conversion
FROM reported LEFT JOIN credited USING (conversion_id)
GROUP BY conversion_channel, conversion_type
