-- The profile snapshots of each scope, numbered in order.
SELECT *, row_number() OVER w AS snapshot_no, lead(published_at) OVER w AS next_at
FROM (SELECT DISTINCT project_id, widget_id, published_at FROM published_profiles)
WINDOW w AS (PARTITION BY project_id, widget_id ORDER BY published_at)
