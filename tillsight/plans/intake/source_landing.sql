WITH cells AS (
    SELECT 'customer_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_headers' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_headers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employee_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM employee_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customer_demographics' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM customer_demographics)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'region_details' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM region_details)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared AS (
    SELECT table_name, column_name, data_type
    FROM information_schema.columns
    WHERE table_name IN ('customer_details', 'order_headers', 'order_details', 'employee_details',
                         'customer_demographics', 'region_details')
)
SELECT table_name, column_name,
       count(cells.table_name) AS row_count,
       count(cells.table_name) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count,
       max(length(cell)) FILTER (data_type = 'VARCHAR') AS max_length
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY declared.table_name, declared.column_name
