-- uses: facts
SELECT customer_id,
       (epoch_us((SELECT max(order_date) FROM facts)) - epoch_us(max(order_date))) // 86400000000 AS recency,
       count(DISTINCT order_id) AS frequency,
       sum(amount)::DECIMAL(28, 2) AS monetary,
       count(DISTINCT product_id) AS product_range,
       coalesce(sum(discount), 0)::DECIMAL(28, 2) AS discount,
       sum(amount)::DOUBLE / count(DISTINCT order_id) AS spend_per_order
FROM facts
GROUP BY customer_id
