WITH weeks AS ({{customers/numbered_weeks}}), converted AS (
    SELECT DISTINCT ON (customer_id) customer_id, conversion_channel, week_no AS first_no, last_no - 3 AS telling_no
    FROM ({{customers/conversions}}) JOIN weeks USING (year_week)
    ORDER BY customer_id, year_week, conversion_date NULLS LAST, conversion_id
), lapses AS (
    SELECT customer_id, min(week_no) AS lapse_no
    FROM ({{customers/customer_idle_spells}}) JOIN weeks ON year_week = first_idle_week
    GROUP BY ALL
), lives AS (
    SELECT conversion_channel, (coalesce(lapse_no, telling_no) - first_no)::INT AS weeks_since_conversion, lapse_no
    FROM converted LEFT JOIN lapses USING (customer_id)
    WHERE first_no <= telling_no
), steps AS (
    SELECT conversion_channel, weeks_since_conversion,
           (SELECT count(*) FROM lives longer
            WHERE longer.conversion_channel IS NOT DISTINCT FROM own.conversion_channel
              AND longer.weeks_since_conversion >= own.weeks_since_conversion) AS at_risk,
           count(lapse_no) AS lapsed
    FROM lives own
    GROUP BY conversion_channel, weeks_since_conversion
)
SELECT *, product(1 - lapsed / at_risk) OVER (PARTITION BY conversion_channel ORDER BY weeks_since_conversion)
              AS survival
FROM steps
