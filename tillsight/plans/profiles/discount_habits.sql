-- uses: rfm_metrics, channel_preference
SELECT customer_id,
       if(discount = 0, 'infinity'::DOUBLE, monetary::DOUBLE / discount::DOUBLE * 100) AS discount_ratio,
       CASE WHEN web_orders > retail_orders OR retail_orders = 0 THEN NULL
            WHEN discount_ratio > 100 THEN 'Bargain Hunter offline'
            WHEN discount_ratio > 0 THEN 'Occasional Discounter Offline' END AS discount_offline,
       CASE WHEN web_orders <= retail_orders THEN NULL
            WHEN discount_ratio > 100 THEN 'Bargain Hunter Online'
            WHEN discount_ratio > 0 THEN 'Occasional Discounter Online' END AS discount_online
FROM rfm_metrics JOIN channel_preference USING (customer_id)
