-- uses: regional_sales
SELECT trait_segment, region, order_year,
       row_number() OVER (PARTITION BY trait_segment, region, order_year ORDER BY sum(amount) DESC, customer_id)
           AS place,
       customer_id,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT order_id) AS transactions,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY trait_segment, region, order_year) AS revenue_share
FROM regional_sales
GROUP BY trait_segment, region, order_year, customer_id
QUALIFY place <= 10
