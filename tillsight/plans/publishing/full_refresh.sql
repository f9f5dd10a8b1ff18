-- uses: reportable_lines, rule_based_profiles, customer_regions, order_periods
SELECT row_number() OVER (PARTITION BY grain
                          ORDER BY trait_segment, micro_segment, region, order_year, month_name, period_no) - 1
           AS sno,
       *,
       CASE trait_segment WHEN 'Enthusiasts' THEN 1 WHEN 'Thrifty' THEN 3 WHEN 'Core' THEN 4 ELSE 2 END::BIGINT
           AS segment_order
FROM (
    SELECT grain, trait_segment, micro_segment, region, order_year, period_no, month_name,
           count(DISTINCT customer_id) AS customers,
           sum(amount)::DECIMAL(28, 2) AS revenue,
           count(DISTINCT order_id) AS transactions
    FROM reportable_lines
    JOIN rule_based_profiles USING (customer_id)
    JOIN customer_regions USING (customer_id)
    JOIN order_periods USING (order_date)
    GROUP BY ALL
)
