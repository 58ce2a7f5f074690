SELECT customer_id, conversion_id, conversion_week, next_conversion_week, year_week AS delivery_week
FROM ({{customers/conversion_history}}) JOIN ({{customers/week_spine}}) ON {{customers/is_current_in_week}}
