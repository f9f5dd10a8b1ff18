-- Every column of the customer profiles except the learned loyalty tier, plus the income band.
-- uses: rfm_metrics, demographic_bands, segment_of_code, customer_growth, behaviour_bands
-- uses: channel_preference, seasonal_shoppers, discount_habits, trait_segments
WITH listed AS (
    SELECT * FROM rfm_metrics JOIN demographic_bands USING (customer_id)
), scored AS (
    SELECT listed.*,
           1 + len([cut FOR cut IN r_cuts IF cut < recency]) AS r_score,
           4 - len([cut FOR cut IN f_cuts IF cut < frequency]) AS f_score,
           4 - len([cut FOR cut IN m_cuts IF cut < monetary]) AS m_score,
           concat(r_score, f_score, m_score) AS rfm_code
    FROM listed, (
        SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r_cuts,
               quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f_cuts,
               quantile_cont(monetary::DECIMAL(30, 4), [0.25, 0.5, 0.75]) AS m_cuts
        FROM listed
    )
)
SELECT customer_id, recency, frequency, scored.monetary, product_range, r_score, f_score, m_score, rfm_code,
       r_score + f_score + m_score AS rfm_total, micro_segment, growth_pct, spend_band, frequency_band,
       range_band, recency_band, channel_band, season_band, growth_band, discount_offline, discount_online,
       trait_segment, income, age_band, income_band
FROM scored
JOIN segment_of_code USING (rfm_code)
JOIN customer_growth USING (customer_id)
JOIN behaviour_bands USING (customer_id)
JOIN channel_preference USING (customer_id)
JOIN seasonal_shoppers USING (customer_id)
JOIN discount_habits USING (customer_id)
JOIN trait_segments USING (customer_id)
