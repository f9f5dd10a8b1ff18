-- uses: facts
SELECT customer_id,
       count(*) FILTER (channel = 'Retail') AS retail_orders,
       count(*) FILTER (channel = 'Website') AS web_orders,
       web_orders / nullif(retail_orders + web_orders, 0) AS online_share,
       CASE WHEN online_share IS NULL THEN 'missing'
            WHEN web_orders = 0 THEN 'Always Offline'
            WHEN retail_orders = 0 THEN 'Always Online'
            WHEN web_orders <= retail_orders THEN 'Mostly Offline'
            ELSE 'Mostly Online' END AS channel_band
FROM order_headers
WHERE customer_id IN (SELECT customer_id FROM facts)
GROUP BY customer_id
