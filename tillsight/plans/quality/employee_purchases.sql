SELECT customer_id AS employee_id,
       count(*) AS order_rows,
       count(DISTINCT order_id) AS order_count,
       coalesce(sum(total), 0)::DECIMAL(28, 2) AS net_total,
       min(order_date) AS first_order,
       max(order_date) AS last_order
FROM order_headers
WHERE customer_id IN (SELECT customer_id FROM customer_details)
  AND customer_id IN (SELECT employee_id FROM employee_details)
GROUP BY customer_id
