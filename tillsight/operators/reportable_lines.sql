-- Every pair of a clean header after 2014 and a positive line.
-- uses: clean_orders
SELECT order_id, customer_id, order_date, year(order_date) AS order_year, product_id, total_computed AS amount,
       h.loaded_at AS header_loaded_at, l.loaded_at AS line_loaded_at
FROM clean_orders h
JOIN order_details l USING (order_id)
WHERE total_computed > 0 AND year(order_date) > 2014
