-- uses: facts
SELECT load_no::BIGINT AS load_no, customer_id,
       min(order_date) AS first_order,
       max(order_date) AS last_order,
       count(DISTINCT order_id) AS frequency,
       count(DISTINCT product_id) AS product_range,
       sum(amount)::DECIMAL(28, 2) AS monetary
FROM facts
JOIN (VALUES (1, TIMESTAMP '2019-07-01'), (2, TIMESTAMP '2019-10-01'), (3, NULL)) loads(load_no, ends_at)
  ON ends_at IS NULL OR (header_loaded_at < ends_at AND line_loaded_at < ends_at)
GROUP BY ALL
