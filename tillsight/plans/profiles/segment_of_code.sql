-- The micro-segment of each of the 64 RFM codes.
SELECT code::VARCHAR AS rfm_code,
       CASE WHEN code = 111 THEN 'Best Customer'
            WHEN rfm_code LIKE '_1_' THEN 'Loyal Customers'
            WHEN rfm_code LIKE '__1' THEN 'Big Spenders'
            WHEN code IN (132, 142, 232, 242) THEN 'New High Spenders'
            WHEN rfm_code SIMILAR TO '[12][34][34]' THEN 'New Low Spenders'
            WHEN rfm_code SIMILAR TO '.[23][34]' THEN 'Low Loyal Customers'
            WHEN code IN (332, 342, 432, 442) THEN 'Rare High Spenders'
            WHEN code = 343 THEN 'At Risk Customers'
            WHEN code = 443 THEN 'Churned Customers'
            WHEN code IN (344, 444) THEN 'Churned Cheap Customers'
            ELSE 'Failed' END AS micro_segment
FROM range(111, 445) codes(code)
WHERE code::VARCHAR SIMILAR TO '[1-4]+'
