-- uses: listed_bands
WITH people AS (
    SELECT DISTINCT customer_id, trait_segment, coalesce(age_band, 'unknown') AS age_band,
           coalesce(nullif(income_band, ''), 'unknown') AS income_band
    FROM stored_segments LEFT JOIN listed_bands USING (customer_id)
)
SELECT *,
       members / sum(members) OVER (PARTITION BY trait_segment) AS segment_share,
       segment_share / (sum(members) OVER (PARTITION BY age_band, income_band) / sum(members) OVER ()) AS lift
FROM (SELECT trait_segment, age_band, income_band, count(*) AS members FROM people GROUP BY ALL)
