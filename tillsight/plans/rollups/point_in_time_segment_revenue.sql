-- uses: reportable_lines
WITH personas AS (
    SELECT published_at, customer_id, min(trait_segment) AS persona
    FROM published_profiles
    WHERE project_id = '00000000-0000-4000-8000-000000000001' AND widget_id = 'SEGMENTATIONLIST'
    GROUP BY ALL
), dated AS (
    SELECT l.*, s.published_at
    FROM reportable_lines l
    ASOF LEFT JOIN (SELECT DISTINCT published_at FROM personas) s ON l.order_date >= s.published_at
)
SELECT order_year, coalesce(persona, 'Unprofiled') AS trait_segment,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT order_id) AS transactions,
       sum(amount)::DECIMAL(28, 2) AS revenue
FROM dated LEFT JOIN personas USING (customer_id, published_at)
GROUP BY ALL
