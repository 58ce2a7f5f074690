SELECT fact_conversions.*, dim_customer.*, year_week
FROM fact_conversions JOIN dim_customer ON sk_customer = fk_customer JOIN dim_date ON sk_date = fk_conversion_date
