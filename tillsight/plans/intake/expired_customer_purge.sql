WITH expired AS (
    SELECT customer_id
    FROM order_headers ANTI JOIN order_feed USING (customer_id)
    GROUP BY customer_id
    HAVING max(order_date) < TIMESTAMP '2015-01-01'
), erased_orders AS (
    SELECT order_id FROM order_headers SEMI JOIN expired USING (customer_id)
    EXCEPT
    SELECT order_id FROM order_headers ANTI JOIN expired USING (customer_id)
), judged AS (
    SELECT table_name, id, coalesce(id IN (FROM expired), false) AS is_erased
    FROM (
        SELECT 'customer_details' AS table_name, customer_id AS id FROM customer_details
        UNION ALL SELECT 'order_headers', customer_id FROM order_headers
        UNION ALL SELECT 'customer_demographics', customer_id FROM customer_demographics
        UNION ALL SELECT 'stored_segments', customer_id FROM stored_segments
        UNION ALL SELECT 'published_profiles', customer_id FROM published_profiles
    )
    UNION ALL
    SELECT 'order_details', order_id, coalesce(order_id IN (FROM erased_orders), false) FROM order_details
)
SELECT table_name,
       count(*) FILTER (NOT is_erased) AS rows_kept,
       count(*) FILTER (is_erased) AS rows_erased,
       count(DISTINCT id) FILTER (NOT is_erased) AS keys_kept
FROM (VALUES ('customer_details'), ('order_headers'), ('order_details'), ('customer_demographics'),
             ('stored_segments'), ('published_profiles')) names (table_name)
LEFT JOIN judged USING (table_name)
GROUP BY table_name
