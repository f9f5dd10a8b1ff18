SELECT project_id, widget_id, w.status AS old_status, coalesce(c.status, w.status) AS status, change_id
FROM project_widgets w
LEFT JOIN (
    SELECT *
    FROM widget_status_changes
    WHERE status IS NOT NULL AND changed_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY project_id, widget_id ORDER BY changed_at DESC, change_id DESC) = 1
) c USING (project_id, widget_id)
