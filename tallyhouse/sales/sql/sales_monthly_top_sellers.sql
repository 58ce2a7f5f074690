SELECT * FROM ({{sales/monthly_leaders}}) WHERE sale_year = 2022
