WITH states AS (
    SELECT regexp_replace(lower(coalesce(state, 'others')), '[^\p{L}\p{N}_]', '', 'g') AS state_key,
           count(*) AS customers, count(DISTINCT state) AS spellings
    FROM customer_details
    GROUP BY state_key
), lookup AS (
    SELECT regexp_replace(lower(state_code), '[^\p{L}\p{N}_]', '', 'g') AS code, region FROM region_details
)
SELECT state_key, customers, spellings, count(code) AS lookup_rows,
       list_sort(list(DISTINCT coalesce(region, 'others'))) AS regions
FROM states LEFT JOIN lookup ON code = state_key
GROUP BY ALL
