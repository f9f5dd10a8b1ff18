-- uses: rfm_metrics
SELECT customer_id, recency, frequency, monetary,
       1 + len([cut FOR cut IN r_cuts IF cut < recency]) AS r_score,
       4 - len([cut FOR cut IN f_cuts IF cut < frequency]) AS f_score,
       4 - len([cut FOR cut IN m_cuts IF cut < monetary]) AS m_score,
       concat(r_score, f_score, m_score) AS rfm_code,
       r_score + f_score + m_score AS rfm_total
FROM rfm_metrics, (
    SELECT quantile_cont(recency, [0.25, 0.5, 0.75]) AS r_cuts,
           quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f_cuts,
           quantile_cont(monetary::DECIMAL(30, 4), [0.25, 0.5, 0.75]) AS m_cuts
    FROM rfm_metrics
)
