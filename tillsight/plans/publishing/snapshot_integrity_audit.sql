SELECT *, repeated_snos = 0 AND missing_snos = 0 AND active_rows = if(is_newest, row_count, 0) AS is_sound
FROM (
    SELECT project_id, widget_id, published_at,
           count(*) AS row_count,
           count(*) FILTER (active = 'Y') AS active_rows,
           count(*) - count(DISTINCT sno) AS repeated_snos,
           greatest(max(sno) + 1, 0) - count(DISTINCT sno) FILTER (sno >= 0) AS missing_snos,
           published_at = max(published_at) OVER (PARTITION BY project_id, widget_id) AS is_newest
    FROM published_profiles
    GROUP BY project_id, widget_id, published_at
)
