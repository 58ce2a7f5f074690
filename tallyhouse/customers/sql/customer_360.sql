{{customers/customer_360_view}}
