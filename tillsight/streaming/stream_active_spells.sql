-- uses: clean_orders
WITH moments AS (
    SELECT customer_id, order_date, count(*) AS n, sum(total) AS total,
           (epoch_us(order_date) - epoch_us(lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date)))
               // 86400000000 AS gap
    FROM clean_orders
    GROUP BY customer_id, order_date
)
SELECT customer_id, min(order_date) AS spell_start, max(order_date) AS spell_end,
       sum(n)::BIGINT AS order_rows, sum(total)::DECIMAL(28, 2) AS order_total,
       CASE WHEN spell_no = 0 THEN 'New' WHEN max(gap) <= 658 THEN 'Dormant' ELSE 'Lost' END AS came_from
FROM (
    SELECT *, count(*) FILTER (gap >= 202) OVER (PARTITION BY customer_id ORDER BY order_date) AS spell_no
    FROM moments
)
GROUP BY customer_id, spell_no
