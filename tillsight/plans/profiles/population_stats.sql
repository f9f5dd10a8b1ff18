-- uses: facts
SELECT max(order_date) AS latest_order,
       min(year(order_date)) AS first_year,
       max(year(order_date)) AS last_year,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT (customer_id, order_id)) AS order_count,
       order_count / nullif(customers, 0) AS orders_per_customer,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM facts
