WITH audited(table_name, column_name, partner) AS (
    VALUES ('order_headers', 'customer_id', 'customer_details.customer_id'),
           ('employee_details', 'employee_id', 'customer_details.customer_id'),
           ('customer_demographics', 'customer_id', 'customer_details.customer_id'),
           ('stored_segments', 'customer_id', 'customer_details.customer_id'),
           ('order_headers', 'order_id', 'order_details.order_id'),
           ('order_details', 'order_id', 'order_headers.order_id')
), ids(origin, id, n) AS (
    SELECT 'customer_details.customer_id', customer_id::VARCHAR, count(*) FROM customer_details GROUP BY 2
    UNION ALL SELECT 'order_headers.customer_id', customer_id::VARCHAR, count(*) FROM order_headers GROUP BY 2
    UNION ALL SELECT 'employee_details.employee_id', employee_id::VARCHAR, count(*) FROM employee_details GROUP BY 2
    UNION ALL SELECT 'customer_demographics.customer_id', customer_id::VARCHAR, count(*)
              FROM customer_demographics GROUP BY 2
    UNION ALL SELECT 'stored_segments.customer_id', customer_id::VARCHAR, count(*) FROM stored_segments GROUP BY 2
    UNION ALL SELECT 'order_headers.order_id', order_id::VARCHAR, count(*) FROM order_headers GROUP BY 2
    UNION ALL SELECT 'order_details.order_id', order_id::VARCHAR, count(*) FROM order_details GROUP BY 2
)
SELECT table_name, column_name,
       coalesce(sum(own.n), 0)::BIGINT AS row_count,
       coalesce(sum(own.n) FILTER (own.id IS NULL), 0)::BIGINT AS null_rows,
       count(own.id) AS distinct_keys,
       count(own.id) FILTER (own.n > 1) AS repeated_keys,
       coalesce(max(own.n) FILTER (own.id IS NOT NULL), 0) AS max_rows_per_key,
       coalesce(sum(own.n) FILTER (own.id IS NOT NULL AND other.id IS NULL), 0)::BIGINT AS orphan_rows
FROM audited
LEFT JOIN ids own ON own.origin = table_name || '.' || column_name
LEFT JOIN ids other ON other.origin = partner AND other.id = own.id
GROUP BY table_name, column_name
