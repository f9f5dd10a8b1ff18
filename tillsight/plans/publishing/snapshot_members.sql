-- The one micro-segment that each profile snapshot gives each of its customers.
-- uses: snapshot_sequence
SELECT project_id, widget_id, published_at, snapshot_no, next_at, customer_id, min(micro_segment) AS micro_segment
FROM published_profiles JOIN snapshot_sequence USING (project_id, widget_id, published_at)
GROUP BY ALL
