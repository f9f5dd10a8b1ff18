-- uses: facts, rfm_scores, channel_preference
WITH favourites AS (
    SELECT customer_id, product_id AS top_product_id, max(max(order_date)) OVER w AS last_order
    FROM facts
    GROUP BY customer_id, product_id
    WINDOW w AS (PARTITION BY customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, product_id) = 1
)
SELECT customer_id, recency, frequency, monetary, last_order, top_product_id, channel_band
FROM rfm_scores JOIN favourites USING (customer_id) JOIN channel_preference USING (customer_id)
WHERE recency BETWEEN 202 AND 658 AND m_score = 1
