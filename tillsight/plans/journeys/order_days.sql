-- Every day on which a customer placed a clean order, numbered, and their next such day.
-- uses: clean_orders
SELECT *, row_number() OVER w AS visit_no, lead(order_day) OVER w AS next_day
FROM (SELECT DISTINCT customer_id, order_date::DATE AS order_day FROM clean_orders)
WINDOW w AS (PARTITION BY customer_id ORDER BY order_day)
