-- The profile history after a refresh, without the learned loyalty tier.
-- uses: rule_based_profiles
SELECT * EXCLUDE (loyalty_tier) REPLACE (
           monetary::DECIMAL(28, 2) AS monetary,
           if(project_id = '00000000-0000-4000-8000-000000000001' AND widget_id = 'SEGMENTATIONLIST', 'N', active)
               AS active)
FROM published_profiles
UNION ALL
SELECT '00000000-0000-4000-8000-000000000001',
       row_number() OVER (ORDER BY customer_id, income NULLS FIRST, age_band NULLS FIRST) - 1,
       'SEGMENTATIONLIST', customer_id, recency, frequency, monetary, product_range, spend_band, frequency_band,
       range_band, recency_band, season_band, growth_band, trait_segment, age_band, income_band,
       CASE trait_segment WHEN 'Enthusiasts' THEN 1 WHEN 'Thrifty' THEN 3 WHEN 'Core' THEN 4 ELSE 2 END,
       micro_segment, 'Y', TIMESTAMP '2020-02-01'
FROM rule_based_profiles
