-- uses: regional_sales
SELECT grouping(s.trait_segment, s.micro_segment, s.region, s.order_year) AS rolled_up,
       coalesce(s.trait_segment, 'ALL') AS trait_segment,
       coalesce(s.micro_segment, 'ALL') AS micro_segment,
       coalesce(s.region, 'ALL') AS region,
       coalesce(s.order_year, 0) AS order_year,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS transactions,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM regional_sales s
GROUP BY CUBE (s.trait_segment, s.micro_segment, s.region, s.order_year)
HAVING count(*) > 0
