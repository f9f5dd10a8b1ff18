-- uses: sales
SELECT date_trunc('month', order_date)::DATE AS month_start, trait_segment, micro_segment,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS transactions,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       (sum(amount) FILTER (header_loaded_at < '2019-12-01' AND line_loaded_at < '2019-12-01'))::DECIMAL(28, 2)
           AS previous_revenue
FROM sales
GROUP BY ALL
