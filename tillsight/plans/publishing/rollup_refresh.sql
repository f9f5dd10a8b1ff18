-- uses: segment_rollups
SELECT * REPLACE (
           revenue::DECIMAL(28, 2) AS revenue,
           if(project_id = '00000000-0000-4000-8000-000000000001' AND widget_id = 'SEGMENTATIONLIST'
              AND widget_name = 'SEGMENTCHART', 'N', active) AS active)
FROM published_rollups
UNION ALL
SELECT '00000000-0000-4000-8000-000000000001',
       row_number() OVER (PARTITION BY grain
                          ORDER BY trait_segment, micro_segment, region, order_year, month_name, period_no) - 1,
       'SEGMENTATIONLIST', 'SEGMENTCHART', *,
       CASE trait_segment WHEN 'Enthusiasts' THEN 1 WHEN 'Thrifty' THEN 3 WHEN 'Core' THEN 4 ELSE 2 END,
       'Y', TIMESTAMP '2020-02-01'
FROM segment_rollups
