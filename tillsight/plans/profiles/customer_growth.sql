-- uses: clean_orders, rfm_metrics, population_stats
WITH starts AS (
    SELECT customer_id, year(order_date) AS first_year, sum(total)::DECIMAL(28, 2) AS first_year_sales
    FROM clean_orders
    GROUP BY customer_id, first_year
    QUALIFY first_year = min(first_year) OVER (PARTITION BY customer_id)
), span AS (
    SELECT nullif(last_year - first_year, 0) AS span_years FROM population_stats
)
SELECT customer_id, monetary, first_year, first_year_sales,
       round_even((pow(monetary::DOUBLE / first_year_sales::DOUBLE, 1 / span_years) - 1) * 100, 0) + 0.0
           AS growth_pct,
       CASE WHEN growth_pct = 1 THEN 'Single Transaction'
            WHEN growth_pct BETWEEN 0 AND 5 THEN 'Stagnant'
            WHEN growth_pct > 5 THEN 'Growing'
            ELSE 'Declining' END AS growth_band
FROM rfm_metrics JOIN starts USING (customer_id), span
