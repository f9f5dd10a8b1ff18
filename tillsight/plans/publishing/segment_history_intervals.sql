-- uses: snapshot_sequence
WITH members AS (
    SELECT *
    FROM published_profiles JOIN snapshot_sequence USING (project_id, widget_id, published_at)
    QUALIFY row_number() OVER (PARTITION BY project_id, widget_id, published_at, customer_id
                               ORDER BY trait_segment, micro_segment) = 1
), marked AS (
    SELECT *,
           if(lag(snapshot_no) OVER w = snapshot_no - 1 AND lag(trait_segment) OVER w = trait_segment
              AND lag(micro_segment) OVER w = micro_segment, NULL, published_at) AS starts_at
    FROM members
    WINDOW w AS (PARTITION BY project_id, widget_id, customer_id ORDER BY snapshot_no)
)
SELECT project_id, widget_id, customer_id, trait_segment, micro_segment, valid_from,
       if(count(next_at) = count(*), max(next_at), NULL) AS valid_to, count(*) AS snapshots
FROM (
    SELECT *, max(starts_at) OVER (PARTITION BY project_id, widget_id, customer_id ORDER BY snapshot_no) AS valid_from
    FROM marked
)
GROUP BY ALL
