-- uses: clean_orders
WITH steps AS (
    SELECT customer_id, year(order_date) AS order_year, channel AS to_channel,
           lag(channel) OVER (PARTITION BY customer_id ORDER BY order_date, order_id, channel) AS from_channel
    FROM (SELECT DISTINCT customer_id, order_date, order_id, channel FROM clean_orders)
    WHERE order_id IS NOT NULL AND channel IN ('Retail', 'Website')
)
SELECT order_year, from_channel, to_channel, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY order_year, from_channel) AS from_share
FROM steps
WHERE from_channel IS NOT NULL
GROUP BY order_year, from_channel, to_channel
