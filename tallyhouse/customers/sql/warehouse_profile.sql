WITH orders AS (SELECT *, discount > 0 AS discounted FROM fact_orders),
all_cells AS MATERIALIZED (
    SELECT {'table_name': table_name, 'name': name} AS column_name, cell.kind, cell.text
    FROM (
        SELECT 'bakery_sales' AS table_name, * FROM (WITH source AS (FROM bakery_sales) FROM ({{customers/typed_cells}}))
        UNION ALL
        SELECT 'fact_orders' AS table_name, * FROM (WITH source AS (FROM orders) FROM ({{customers/typed_cells}}))
        UNION ALL
        SELECT 'fact_conversions' AS table_name, * FROM (WITH source AS (FROM fact_conversions) FROM ({{customers/typed_cells}}))
        UNION ALL
        SELECT 'dim_customer' AS table_name, * FROM (WITH source AS (FROM dim_customer) FROM ({{customers/typed_cells}}))
        UNION ALL
        SELECT 'dim_product' AS table_name, * FROM (WITH source AS (FROM dim_product) FROM ({{customers/typed_cells}}))
        UNION ALL
        SELECT 'dim_date' AS table_name, * FROM (WITH source AS (FROM dim_date) FROM ({{customers/typed_cells}}))
    )
), texts AS (
    WITH cells AS (SELECT column_name, text AS value FROM all_cells WHERE kind IN ('VARCHAR', 'BOOLEAN'))
    FROM ({{salary/text_figures}})
), numbers AS (
    WITH cells AS (SELECT column_name, text::DOUBLE AS value FROM all_cells WHERE regexp_matches(kind, 'INT|DECIMAL'))
    FROM ({{salary/numeric_figures}})
), moments AS (
    SELECT column_name, count(text) AS n,
           list_sort(list(epoch_us(text::TIMESTAMP)::HUGEINT) FILTER (text IS NOT NULL)) AS micros
    FROM all_cells WHERE kind IN ('DATE', 'TIMESTAMP') GROUP BY ALL
), times AS (
    SELECT column_name, n AS value_count, t[1] AS mean_time, t[2] AS min_time, t[3] AS p25_time, t[4] AS p50_time,
           t[5] AS p75_time, t[6] AS max_time
    FROM (
        SELECT *, [date_trunc('second', make_timestamp(moment::BIGINT)) FOR moment IN [list_sum(micros) // nullif(n, 0)] || [
            (micros[place // 4 + 1] * (4 - place % 4) + micros[(place + 3) // 4 + 1] * (place % 4)) // 4
            FOR place IN [quarter * (n - 1) FOR quarter IN range(5)]
        ]] AS t
        FROM moments
    )
)
SELECT column_name.table_name, column_name.name AS column_name, value_count, cell_count - 1 - value_count AS null_count,
       * EXCLUDE (column_name, value_count, cell_count)
FROM (FROM texts UNION ALL BY NAME FROM numbers UNION ALL BY NAME FROM times)
JOIN (SELECT column_name, count(*) AS cell_count FROM all_cells GROUP BY ALL) USING (column_name)
