-- uses: facts
SELECT order_id, customer_id, channel, order_date, product_id, amount, discount,
       year(order_date) AS order_year, strftime(order_date, '%b') AS month_name
FROM facts
