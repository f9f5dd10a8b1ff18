-- uses: sales
SELECT trait_segment, date_trunc('week', order_date)::DATE AS week_start,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS transactions,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
