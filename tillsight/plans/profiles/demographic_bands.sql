-- uses: facts, listed_bands
SELECT customer_id, income, coalesce(income_band, '') AS income_band, age_band
FROM (SELECT DISTINCT customer_id FROM facts)
LEFT JOIN listed_bands USING (customer_id)
