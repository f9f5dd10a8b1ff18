-- uses: order_feed_ingest
WITH winners AS (
    SELECT *
    FROM order_feed_ingest
    WHERE verdict = 'ok'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY sent_at DESC NULLS LAST, feed_id DESC) = 1
)
SELECT *, 'kept' AS outcome FROM order_headers ANTI JOIN winners USING (order_id)
UNION ALL
SELECT order_id, customer_id, channel, total, order_date, sent_at,
       if(order_id IN (SELECT order_id FROM order_headers), 'updated', 'inserted')
FROM winners
