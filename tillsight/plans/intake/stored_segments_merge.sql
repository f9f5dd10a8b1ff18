-- uses: trait_segments, micro_segments
SELECT customer_id,
       s.trait_segment AS old_trait, s.micro_segment AS old_micro,
       f.trait_segment AS new_trait, f.micro_segment AS new_micro,
       CASE WHEN old_trait IS NULL THEN 'inserted'
            WHEN new_trait IS NULL THEN 'deleted'
            WHEN old_trait = new_trait AND old_micro = new_micro THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM (SELECT DISTINCT * FROM stored_segments) s
FULL JOIN (SELECT * FROM trait_segments JOIN micro_segments USING (customer_id)) f USING (customer_id)
