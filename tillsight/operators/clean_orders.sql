-- Headers with a positive total and a date, of known customers who are not staff.
SELECT h.*
FROM order_headers h
WHERE total > 0
  AND order_date IS NOT NULL
  AND customer_id IN (SELECT customer_id FROM customer_details)
  AND NOT EXISTS (SELECT 1 FROM employee_details e WHERE e.employee_id = h.customer_id)
