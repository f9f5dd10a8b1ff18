-- The rollup rows that the default report shows before any refresh.
SELECT *
FROM published_rollups
WHERE project_id = '00000000-0000-4000-8000-000000000001' AND widget_id = 'SEGMENTATIONLIST'
  AND widget_name = 'SEGMENTCHART' AND active = 'Y'
