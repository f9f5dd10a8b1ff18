-- uses: facts
WITH years AS (
    SELECT unnest(generate_series(min(year(order_date)), max(year(order_date)))) AS order_year FROM facts
), customer_years AS (
    SELECT order_year, customer_id,
           min(year(order_date)) AS first_year,
           sum(if(year(order_date) = order_year - 1, amount, 0)) AS earlier,
           sum(if(year(order_date) = order_year, amount, 0)) AS later
    FROM years JOIN facts ON year(order_date) <= order_year
    GROUP BY ALL
    HAVING earlier > 0 OR later > 0
)
SELECT order_year,
       CASE WHEN first_year = order_year THEN 'new'
            WHEN earlier = 0 THEN 'returned'
            WHEN later = 0 THEN 'lapsed'
            WHEN later > earlier THEN 'grew'
            WHEN later < earlier THEN 'shrank'
            ELSE 'steady' END AS movement,
       count(*) AS customers,
       sum(earlier)::DECIMAL(28, 2) AS prior_revenue,
       sum(later)::DECIMAL(28, 2) AS revenue,
       sum(later - earlier)::DECIMAL(28, 2) AS change
FROM customer_years
GROUP BY ALL
