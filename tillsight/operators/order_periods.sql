-- The period of every order time at each of the four grains.
SELECT order_date, 'year' AS grain, 0::BIGINT AS period_no, NULL::VARCHAR AS month_name FROM order_headers
UNION SELECT order_date, 'quarter', quarter(order_date), NULL FROM order_headers
UNION SELECT order_date, 'month', month(order_date), strftime(order_date, '%b') FROM order_headers
UNION SELECT order_date, 'week', weekofyear(order_date), NULL FROM order_headers
