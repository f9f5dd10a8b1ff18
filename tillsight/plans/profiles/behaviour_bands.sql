-- uses: rfm_metrics
SELECT customer_id,
       CASE WHEN monetary <= 80 * frequency THEN 'Frugal'
            WHEN monetary <= 300 * frequency THEN 'Prudent'
            WHEN monetary <= 1000 * frequency THEN 'Premium'
            WHEN monetary <= 2000 * frequency THEN 'Splurge'
            ELSE 'Lavish' END AS spend_band,
       CASE WHEN frequency = 1 THEN 'Oneoff' WHEN frequency <= 4 THEN 'Occasional' ELSE 'Regular' END
           AS frequency_band,
       CASE WHEN product_range = 1 THEN 'Singleton'
            WHEN product_range <= 4 THEN 'Assortment'
            WHEN product_range <= 15 THEN 'Collector'
            ELSE 'Medley' END AS range_band,
       CASE WHEN recency <= 201 THEN 'Active' WHEN recency <= 658 THEN 'Dormant' ELSE 'Lost' END AS recency_band
FROM rfm_metrics
