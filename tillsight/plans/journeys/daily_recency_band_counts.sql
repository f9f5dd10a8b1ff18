-- uses: order_days
WITH calendar AS (
    SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS as_of FROM order_days
)
SELECT as_of,
       count(*) FILTER (visit_no = 1 AND order_day = as_of) AS new_customers,
       count(*) FILTER (as_of - order_day <= 201) AS active_customers,
       count(*) FILTER (as_of - order_day BETWEEN 202 AND 658) AS dormant_customers,
       count(*) FILTER (as_of - order_day > 658) AS lost_customers
FROM calendar JOIN order_days ON order_day <= as_of AND as_of < coalesce(next_day, DATE 'infinity')
GROUP BY as_of
