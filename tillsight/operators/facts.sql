-- Every pair of a clean header and a positive line with a product.
-- uses: clean_orders
SELECT order_id, customer_id, channel, order_date, product_id, total_computed AS amount, discount,
       h.loaded_at AS header_loaded_at, l.loaded_at AS line_loaded_at
FROM clean_orders h
JOIN order_details l USING (order_id)
WHERE total_computed > 0 AND product_id IS NOT NULL
