SELECT *
FROM ({{customers/conversion_history}})
LEFT JOIN (SELECT COLUMNS('^order_.*') AS 'first_\0' FROM ({{customers/order_details}}))
       ON first_order_number = order_number
