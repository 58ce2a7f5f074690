SELECT conversion_id, conversion_date AS signed_up_on, conversion_channel AS channel,
       order_number AS first_order_number
FROM fact_conversions
