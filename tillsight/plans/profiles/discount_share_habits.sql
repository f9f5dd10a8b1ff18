-- uses: rfm_metrics, channel_preference
SELECT channel_band,
       CASE WHEN m.discount > monetary THEN 'Bargain Hunter'
            WHEN m.discount > 0 THEN 'Occasional Discounter'
            WHEN m.discount = 0 THEN 'Full Price Shopper'
            ELSE 'Unlabelled' END AS habit,
       count(*) AS customers,
       sum(monetary)::DECIMAL(28, 2) AS revenue,
       sum(m.discount)::DECIMAL(28, 2) AS discount,
       sum(m.discount) / sum(monetary) * 100 AS discount_pct
FROM rfm_metrics m JOIN channel_preference USING (customer_id)
GROUP BY channel_band, habit
