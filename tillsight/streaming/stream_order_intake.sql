-- uses: clean_orders
SELECT DISTINCT order_id, customer_id, channel, total, order_date FROM clean_orders
