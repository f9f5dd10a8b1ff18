-- uses: rule_based_profiles, full_refresh, live_rollups
WITH visible AS (
    SELECT unnest(['stopped', 'restarted']) AS stage, 'profile' AS extract_name, monetary AS amount,
           TIMESTAMP '2020-02-01' AS published_at
    FROM rule_based_profiles
    UNION ALL SELECT 'stopped', grain, revenue, published_at FROM live_rollups
    UNION ALL SELECT 'restarted', grain, revenue, TIMESTAMP '2020-02-01' FROM full_refresh
), extracts AS (
    SELECT stage, unnest(['profile', 'year', 'quarter', 'month', 'week']) AS extract_name
    FROM (VALUES ('stopped'), ('restarted')) stages(stage)
)
SELECT stage, extract_name,
       count(published_at) AS active_rows,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS active_amount,
       count(DISTINCT published_at) AS active_snapshots,
       (SELECT if(stage = 'stopped', status, 'COM')
        FROM project_widgets
        WHERE project_id = '00000000-0000-4000-8000-000000000001' AND widget_id = 'SEGMENTATIONLIST') AS status
FROM extracts LEFT JOIN visible USING (stage, extract_name)
GROUP BY stage, extract_name
