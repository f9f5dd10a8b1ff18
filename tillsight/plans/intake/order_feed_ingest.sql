SELECT feed_id, order_id, customer_id, channel,
       CASE WHEN money SIMILAR TO '-?[0-9]{1,16}(\.[0-9]{1,2})?' THEN try_cast(money AS DECIMAL(18, 2)) END AS total,
       CASE WHEN moment SIMILAR TO '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?'
                 AND moment NOT LIKE '0000%'
            THEN try_cast(moment AS TIMESTAMP) END AS order_date,
       sent_at,
       CASE WHEN order_id IS NULL THEN 'no_order_id'
            WHEN money <> '' AND total IS NULL THEN 'bad_total'
            WHEN moment <> '' AND order_date IS NULL THEN 'bad_date'
            ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT *, trim(total_text, ' ') AS money, trim(order_date_text, ' ') AS moment FROM order_feed)
