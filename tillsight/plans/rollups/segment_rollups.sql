-- uses: regional_sales, order_periods
SELECT grain, trait_segment, micro_segment, region, order_year, period_no, month_name,
       count(DISTINCT customer_id) AS customers,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT order_id) AS transactions
FROM regional_sales JOIN order_periods USING (order_date)
GROUP BY ALL
