WITH cells AS (
    SELECT unnest(['conversion_type', 'conversion_channel']) AS column_name,
           unnest([conversion_type, conversion_channel]) AS value
    FROM (SELECT 1) LEFT JOIN fact_conversions ON true
)
{{salary/text_figures}}
