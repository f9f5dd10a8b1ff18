-- uses: order_days
SELECT micro_segment, count(*) AS gaps, avg(gap) AS mean_days,
       quantile_cont(gap, 0.5) AS p50_days, quantile_cont(gap, 0.9) AS p90_days,
       count(*) FILTER (gap > 201) AS over_201, count(*) FILTER (gap > 658) AS over_658
FROM (SELECT customer_id, next_day - order_day AS gap FROM order_days WHERE next_day IS NOT NULL)
JOIN (SELECT DISTINCT * FROM stored_segments) USING (customer_id)
GROUP BY micro_segment
