-- uses: rfm_metrics, behaviour_bands
WITH limits(metric, band, upper_limit, band_no) AS (
    VALUES ('spend_per_order', 'Frugal', 80, 1), ('spend_per_order', 'Prudent', 300, 2),
           ('spend_per_order', 'Premium', 1000, 3), ('spend_per_order', 'Splurge', 2000, 4),
           ('spend_per_order', 'Lavish', NULL, 5),
           ('frequency', 'Oneoff', 1, 1), ('frequency', 'Occasional', 4, 2), ('frequency', 'Regular', NULL, 3),
           ('product_range', 'Singleton', 1, 1), ('product_range', 'Assortment', 4, 2),
           ('product_range', 'Collector', 15, 3), ('product_range', 'Medley', NULL, 4),
           ('recency', 'Active', 201, 1), ('recency', 'Dormant', 658, 2), ('recency', 'Lost', NULL, 3)
), banded AS (
    SELECT unnest(['spend_per_order', 'frequency', 'product_range', 'recency']) AS metric,
           unnest([spend_per_order, frequency, product_range, recency]) AS x,
           unnest([spend_band, frequency_band, range_band, recency_band]) AS band,
           monetary
    FROM rfm_metrics JOIN behaviour_bands USING (customer_id)
), everyone AS (
    SELECT metric, count(*) AS all_customers, sum(monetary) AS all_revenue,
           CASE metric WHEN 'spend_per_order' THEN quantile_cont(x, [1 / 5, 2 / 5, 3 / 5, 4 / 5])
                       WHEN 'product_range' THEN quantile_cont(x, [1 / 4, 2 / 4, 3 / 4])
                       ELSE quantile_cont(x, [1 / 3, 2 / 3]) END AS cuts
    FROM banded
    GROUP BY metric
)
SELECT metric, band, upper_limit::BIGINT AS upper_limit, cuts[band_no] AS even_limit,
       count(x) AS customers,
       count(x) / any_value(all_customers) AS customer_share,
       coalesce(sum(monetary), 0) / any_value(all_revenue) AS revenue_share
FROM limits JOIN everyone USING (metric) LEFT JOIN banded USING (metric, band)
GROUP BY 1, 2, 3, 4
