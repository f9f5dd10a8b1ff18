-- uses: clean_orders, regional_sales
WITH once AS (
    SELECT year(order_date) AS order_year,
           sum(if(product_id IS NOT NULL, total_computed, 0))::DECIMAL(28, 2) AS profile_revenue,
           sum(if(product_id IS NULL, total_computed, 0))::DECIMAL(28, 2) AS no_product,
           sum(if(year(order_date) <= 2014, total_computed, 0))::DECIMAL(28, 2) AS before_cutoff,
           sum(if(year(order_date) > 2014 AND customer_id NOT IN (SELECT customer_id FROM stored_segments),
                  total_computed, 0))::DECIMAL(28, 2) AS unsegmented
    FROM clean_orders JOIN order_details USING (order_id)
    WHERE total_computed > 0
    GROUP BY order_year
)
SELECT once.*,
       (coalesce(reported, 0) - (profile_revenue + no_product - before_cutoff - unsegmented))::DECIMAL(28, 2)
           AS lookup_repeats,
       coalesce(reported, 0)::DECIMAL(28, 2) AS rollup_revenue
FROM once
LEFT JOIN (SELECT order_year, sum(amount) AS reported FROM regional_sales GROUP BY order_year) USING (order_year)
