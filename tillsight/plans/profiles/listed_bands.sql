-- The income and the two bands of every row of the demographics lookup.
SELECT customer_id,
       try_cast(regexp_extract(income_group, '[0-9]+') AS BIGINT) AS income,
       CASE WHEN income IS NULL OR income = 0 THEN ''
            WHEN income < 50 THEN '<$50K'
            WHEN income <= 100 THEN '$50k-$100K'
            WHEN income <= 150 THEN '$100k-$150K'
            ELSE '>150K' END AS income_band,
       CASE WHEN age_group IN ('<35', '35-54', '55-65', '65+') THEN age_group
            WHEN age_group = '55-64' THEN '55-65' END AS age_band
FROM customer_demographics
