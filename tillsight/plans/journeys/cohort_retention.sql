-- uses: clean_orders
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month FROM clean_orders GROUP BY 1)
)
SELECT cohort_month, date_diff('month', cohort_month, order_date::DATE) AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention,
       sum(total)::DECIMAL(28, 2) AS order_total
FROM clean_orders JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
