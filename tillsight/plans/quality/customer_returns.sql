SELECT customer_id,
       (SELECT min(micro_segment) FROM stored_segments s WHERE s.customer_id = c.customer_id) AS micro_segment,
       monetary, returned, return_orders,
       (monetary - returned)::DECIMAL(28, 2) AS net_value,
       returned::DOUBLE / nullif(monetary, 0)::DOUBLE AS return_rate
FROM (
    SELECT customer_id,
           sum(if(total > 0 AND total_computed > 0, total_computed, 0))::DECIMAL(28, 2) AS monetary,
           sum(if(total_computed < 0, -total_computed, 0))::DECIMAL(28, 2) AS returned,
           count(DISTINCT order_id) FILTER (total_computed < 0) AS return_orders
    FROM order_headers h
    JOIN order_details USING (order_id)
    WHERE order_date IS NOT NULL AND product_id IS NOT NULL
      AND customer_id IN (SELECT customer_id FROM customer_details)
      AND NOT EXISTS (SELECT 1 FROM employee_details e WHERE e.employee_id = h.customer_id)
    GROUP BY customer_id
) c
WHERE return_orders > 0
