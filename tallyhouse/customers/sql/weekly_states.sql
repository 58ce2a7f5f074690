-- Every customer in every reported week from their first order on, with the weeks since their last.
WITH weeks AS ({{customers/numbered_weeks}}), active AS (
    SELECT DISTINCT customer_id, week_no, week_no AS order_no FROM ({{customers/orders}}) JOIN weeks USING (year_week)
), states AS (
    SELECT customer_id, weeks.*, week_no - max(order_no) OVER (PARTITION BY customer_id ORDER BY week_no) AS idle
    FROM (SELECT customer_id, min(week_no) AS first_no FROM active GROUP BY ALL)
    JOIN weeks ON week_no >= first_no
    LEFT JOIN active USING (customer_id, week_no)
)
SELECT *, lag(idle) OVER (PARTITION BY customer_id ORDER BY week_no) AS idle_before FROM states
