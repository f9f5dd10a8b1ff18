-- Every customer, once per lookup row that matches their state.
SELECT customer_id, coalesce(region, 'others') AS region
FROM customer_details
LEFT JOIN region_details
  ON regexp_replace(lower(state), '[^\p{L}\p{N}_]', '', 'g')
   = regexp_replace(lower(state_code), '[^\p{L}\p{N}_]', '', 'g')
