-- uses: snapshot_members
WITH RECURSIVE segments AS (
    SELECT project_id, widget_id, micro_segment, count(*) FILTER (next_at IS NULL) AS members
    FROM snapshot_members
    GROUP BY ALL
), moves AS (
    SELECT project_id, widget_id, a.micro_segment, b.micro_segment AS destination, count(*) AS n
    FROM snapshot_members a JOIN snapshot_members b USING (project_id, widget_id, customer_id)
    WHERE b.snapshot_no = a.snapshot_no + 1
    GROUP BY ALL
), chances AS (
    SELECT project_id, widget_id, micro_segment, destination,
           coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY project_id, widget_id, micro_segment),
                    (micro_segment = destination)::INT) AS chance
    FROM segments
    JOIN (SELECT project_id, widget_id, micro_segment AS destination FROM segments) USING (project_id, widget_id)
    LEFT JOIN moves USING (project_id, widget_id, micro_segment, destination)
), steps AS (
    SELECT project_id, widget_id, 0::BIGINT AS step_no, micro_segment,
           members / sum(members) OVER (PARTITION BY project_id, widget_id) AS projected_share
    FROM segments
    UNION ALL
    SELECT project_id, widget_id, step_no + 1, destination, sum(projected_share * chance)
    FROM steps JOIN chances USING (project_id, widget_id, micro_segment)
    WHERE step_no < 20
    GROUP BY ALL
)
SELECT * FROM steps
