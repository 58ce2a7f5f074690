year_week >= conversion_week AND coalesce(year_week < next_conversion_week, true)
