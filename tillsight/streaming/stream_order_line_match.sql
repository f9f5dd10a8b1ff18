SELECT l.order_id, item_id, total_computed AS amount, l.loaded_at AS line_loaded_at,
       h.order_id IS NOT NULL AS is_matched, customer_id, h.loaded_at AS header_loaded_at
FROM order_details l
LEFT JOIN order_headers h
  ON h.order_id = l.order_id AND abs(epoch_us(h.loaded_at) - epoch_us(l.loaded_at)) <= 86400000000
WHERE total_computed > 0 AND l.loaded_at IS NOT NULL
