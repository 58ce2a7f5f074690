{{salary/salary_table_replace}}
