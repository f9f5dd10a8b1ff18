-- uses: sales
SELECT (SELECT count(*) FROM order_headers JOIN customer_details USING (customer_id)) AS joined_orders,
       (SELECT count(DISTINCT customer_id) FROM sales) AS sales_customers
