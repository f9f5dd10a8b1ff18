-- uses: rfm_metrics
SELECT customer_id, monetary, sno, running_revenue, running_revenue / revenue AS running_share,
       CASE WHEN (running_revenue - monetary) * 100 < revenue * 80 THEN 'A'
            WHEN (running_revenue - monetary) * 100 < revenue * 95 THEN 'B'
            ELSE 'C' END AS value_class
FROM (
    SELECT *, row_number() OVER w - 1 AS sno, (sum(monetary) OVER w)::DECIMAL(28, 2) AS running_revenue,
           sum(monetary) OVER () AS revenue
    FROM rfm_metrics
    WINDOW w AS (ORDER BY monetary DESC, customer_id)
)
