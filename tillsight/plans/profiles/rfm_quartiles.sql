-- uses: rfm_metrics
SELECT metric, count(*) AS customers,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75
FROM (
    SELECT 'recency' AS metric, recency::DOUBLE AS x FROM rfm_metrics
    UNION ALL SELECT 'frequency', frequency::DOUBLE FROM rfm_metrics
    UNION ALL SELECT 'monetary', monetary::DOUBLE FROM rfm_metrics
)
GROUP BY metric
