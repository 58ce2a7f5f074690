SELECT DISTINCT article, unit_price FROM bakery_sales
