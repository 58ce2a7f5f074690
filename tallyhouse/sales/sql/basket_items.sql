SELECT DISTINCT ticket_number, article FROM bakery_sales WHERE article IS NOT NULL AND quantity > 0
