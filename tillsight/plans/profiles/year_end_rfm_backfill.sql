-- uses: facts, segment_of_code
WITH standings AS (
    SELECT as_of_year, customer_id,
           (epoch_us(max(max(order_date)) OVER (PARTITION BY as_of_year)) - epoch_us(max(order_date)))
               // 86400000000 AS recency,
           count(DISTINCT order_id) AS frequency,
           sum(amount)::DECIMAL(28, 2) AS monetary
    FROM facts
    JOIN (SELECT DISTINCT year(order_date) AS as_of_year FROM facts) ON year(order_date) <= as_of_year
    GROUP BY as_of_year, customer_id
), cuts AS (
    SELECT as_of_year,
           quantile_cont(recency, [0.25, 0.5, 0.75]) AS r_cuts,
           quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f_cuts,
           quantile_cont(monetary::DECIMAL(30, 4), [0.25, 0.5, 0.75]) AS m_cuts
    FROM standings
    GROUP BY as_of_year
), coded AS (
    SELECT standings.*,
           concat(1 + len([cut FOR cut IN r_cuts IF cut < recency]),
                  4 - len([cut FOR cut IN f_cuts IF cut < frequency]),
                  4 - len([cut FOR cut IN m_cuts IF cut < monetary])) AS rfm_code
    FROM standings JOIN cuts USING (as_of_year)
)
SELECT coded.*, micro_segment FROM coded JOIN segment_of_code USING (rfm_code)
