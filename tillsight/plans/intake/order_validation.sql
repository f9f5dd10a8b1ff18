SELECT order_id, customer_id, channel, total, order_date,
       CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_details)
                THEN 'unknown_customer'
            WHEN customer_id IN (SELECT employee_id FROM employee_details) THEN 'employee'
            WHEN total IS NULL OR total <= 0 THEN 'bad_total'
            WHEN order_date IS NULL THEN 'no_date'
            ELSE 'clean' END AS verdict
FROM order_headers
