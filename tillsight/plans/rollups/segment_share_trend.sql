-- uses: regional_sales
WITH monthly AS (
    SELECT region, trait_segment, date_trunc('month', order_date)::DATE AS month_start,
           sum(amount)::DECIMAL(28, 2) AS revenue
    FROM regional_sales
    GROUP BY ALL
)
SELECT m.*,
       m.revenue / sum(m.revenue) OVER (PARTITION BY m.region, m.month_start) AS revenue_share,
       (sum(m.revenue) OVER (PARTITION BY m.region, m.trait_segment, year(m.month_start) ORDER BY m.month_start))
           ::DECIMAL(28, 2) AS year_to_date,
       p.revenue AS prior_year_revenue,
       (m.revenue / p.revenue - 1) * 100 AS change_pct
FROM monthly m
LEFT JOIN monthly p
  ON p.region = m.region AND p.trait_segment = m.trait_segment AND p.month_start + INTERVAL 1 YEAR = m.month_start
