-- uses: rfm_metrics, micro_segments
SELECT micro_segment,
       count(*) AS customers,
       sum(frequency)::BIGINT AS order_count,
       sum(monetary)::DECIMAL(28, 2) AS revenue,
       avg(recency) AS mean_recency,
       count(*) / (SELECT count(*) FROM rfm_metrics) AS customer_share,
       sum(monetary) / (SELECT sum(monetary) FROM rfm_metrics) AS revenue_share
FROM rfm_metrics JOIN micro_segments USING (customer_id)
GROUP BY micro_segment
