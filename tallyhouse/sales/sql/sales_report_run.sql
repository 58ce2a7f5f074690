SELECT 'sales_price_range' AS report, count(*) AS row_count FROM ({{sales/sales_price_range}})
UNION ALL SELECT 'sales_nth_best_seller', count(*) FROM ({{sales/sales_nth_best_seller}})
UNION ALL SELECT 'sales_monthly_top_sellers', count(*) FROM ({{sales/sales_monthly_top_sellers}})
UNION ALL SELECT 'sales_large_tickets', count(*) FROM ({{sales/sales_large_tickets}})
UNION ALL SELECT 'sales_daily_average', count(*) FROM ({{sales/sales_daily_average}})
UNION ALL SELECT 'sales_best_weekday', count(*) FROM ({{sales/sales_best_weekday}})
UNION ALL SELECT 'sales_peak_times', count(*) FROM ({{sales/sales_peak_times}})
UNION ALL SELECT 'sales_monthly_lowest', count(*) FROM ({{sales/sales_monthly_lowest}})
UNION ALL SELECT 'sales_revenue_share', count(*) FROM ({{sales/sales_revenue_share}})
UNION ALL SELECT 'sales_order_rate', count(*) FROM ({{sales/sales_order_rate}})
