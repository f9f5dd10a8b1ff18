-- uses: clean_orders
SELECT month_start,
       count(*) AS order_rows,
       count(*) FILTER (lag_days >= 1) AS late_rows,
       max(lag_days) AS max_lag_days,
       count(*) FILTER (after_close) AS after_close_rows,
       sum(if(after_close, total, 0))::DECIMAL(28, 2) AS after_close_total
FROM (
    SELECT total, date_trunc('month', order_date)::DATE AS month_start,
           greatest(epoch_us(loaded_at) - epoch_us(order_date), 0) // 86400000000 AS lag_days,
           date_trunc('month', loaded_at) > month_start AS after_close
    FROM clean_orders
    WHERE loaded_at IS NOT NULL
)
GROUP BY month_start
