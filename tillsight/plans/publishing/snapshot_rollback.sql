SELECT project_id, widget_id, published_at, sno, customer_id, trait_segment, micro_segment,
       if(project_id = '00000000-0000-4000-8000-000000000001' AND widget_id = 'SEGMENTATIONLIST'
          AND max(age) OVER (PARTITION BY project_id, widget_id) > 1, if(age = 2, 'Y', 'N'), active) AS active
FROM (
    SELECT *, dense_rank() OVER (PARTITION BY project_id, widget_id ORDER BY published_at DESC) AS age
    FROM published_profiles
)
