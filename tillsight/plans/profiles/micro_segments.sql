-- uses: rfm_scores, segment_of_code
SELECT customer_id, rfm_code, micro_segment FROM rfm_scores JOIN segment_of_code USING (rfm_code)
