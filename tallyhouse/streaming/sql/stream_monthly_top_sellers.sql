{{sales/monthly_leaders}}
