-- uses: snapshot_members
WITH moves AS (
    SELECT project_id, widget_id, published_at,
           coalesce(a.micro_segment, '(absent)') AS from_segment,
           coalesce(b.micro_segment, '(absent)') AS to_segment,
           count(*) AS customers
    FROM (SELECT * REPLACE (next_at AS published_at) FROM snapshot_members WHERE next_at IS NOT NULL) a
    FULL JOIN (SELECT * FROM snapshot_members WHERE snapshot_no > 1) b
        USING (project_id, widget_id, published_at, customer_id)
    GROUP BY ALL
)
SELECT *,
       customers / sum(customers) OVER (PARTITION BY project_id, widget_id, published_at, from_segment) AS from_share
FROM moves
