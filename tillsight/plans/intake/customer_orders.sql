SELECT order_id, customer_id, channel, total, order_date, state
FROM order_headers JOIN customer_details USING (customer_id)
