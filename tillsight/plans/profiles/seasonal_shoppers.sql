-- uses: facts
SELECT customer_id,
       sum(if(month_name = 'January', n, 0))::BIGINT AS lines_jan,
       sum(if(month_name = 'February', n, 0))::BIGINT AS lines_feb,
       sum(if(month_name = 'March', n, 0))::BIGINT AS lines_mar,
       sum(if(month_name = 'April', n, 0))::BIGINT AS lines_apr,
       sum(if(month_name = 'May', n, 0))::BIGINT AS lines_may,
       sum(if(month_name = 'June', n, 0))::BIGINT AS lines_jun,
       sum(if(month_name = 'July', n, 0))::BIGINT AS lines_jul,
       sum(if(month_name = 'August', n, 0))::BIGINT AS lines_aug,
       sum(if(month_name = 'September', n, 0))::BIGINT AS lines_sep,
       sum(if(month_name = 'October', n, 0))::BIGINT AS lines_oct,
       sum(if(month_name = 'November', n, 0))::BIGINT AS lines_nov,
       sum(if(month_name = 'December', n, 0))::BIGINT AS lines_dec,
       sum(n)::BIGINT AS line_count,
       if(2 * max(n) > sum(n), arg_max(month_name, n), 'Sporadic') || ' Shoppers' AS season_band
FROM (SELECT customer_id, monthname(order_date) AS month_name, count(*) AS n FROM facts GROUP BY ALL)
GROUP BY customer_id
