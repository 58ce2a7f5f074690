WITH lines AS ({{sales/lines}}), tickets AS (
    SELECT ticket_number, sale_year, sale_month, count(*) AS ticket_lines, sum(amount) AS revenue
    FROM lines
    GROUP BY ALL
)
SELECT sale_year, sale_month, ticket_lines, count(*) AS tickets, sum(revenue) AS revenue FROM tickets GROUP BY ALL
