-- uses: segment_rollups, live_rollups
SELECT grain, trait_segment, micro_segment, region, order_year, period_no, published_revenue,
       revenue AS current_revenue,
       (coalesce(revenue, 0) - coalesce(published_revenue, 0))::DECIMAL(28, 2) AS difference,
       CASE WHEN published_revenue IS NULL THEN 'new'
            WHEN revenue IS NULL THEN 'gone'
            WHEN revenue <> published_revenue THEN 'changed'
            ELSE 'same' END AS outcome
FROM (
    SELECT grain, trait_segment, micro_segment, region, order_year, period_no,
           sum(revenue)::DECIMAL(28, 2) AS published_revenue
    FROM live_rollups
    GROUP BY ALL
)
FULL JOIN segment_rollups USING (grain, trait_segment, micro_segment, region, order_year, period_no)
