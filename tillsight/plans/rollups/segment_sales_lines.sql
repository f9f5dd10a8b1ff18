-- uses: regional_sales
SELECT order_id, customer_id, order_date, amount, trait_segment, micro_segment, region, order_year,
       quarter(order_date) AS quarter_no, month(order_date) AS month_no,
       strftime(order_date, '%b') AS month_name, weekofyear(order_date) AS week_no
FROM regional_sales
