-- uses: facts, rfm_metrics
SELECT customer_id, last_order, recency, frequency, monetary
FROM rfm_metrics
JOIN (SELECT customer_id, max(order_date) AS last_order FROM facts GROUP BY customer_id) USING (customer_id)
