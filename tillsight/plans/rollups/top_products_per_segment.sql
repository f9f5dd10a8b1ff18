-- uses: sales
WITH sold AS (
    SELECT * FROM sales WHERE product_id IS NOT NULL
), cells AS (
    SELECT micro_segment, product_id, count(DISTINCT customer_id) AS buyers, sum(amount)::DECIMAL(28, 2) AS revenue
    FROM sold
    GROUP BY ALL
)
SELECT micro_segment,
       row_number() OVER (PARTITION BY micro_segment ORDER BY buyers DESC, product_id) AS place,
       product_id, buyers, revenue,
       buyers / in_segment AS reach,
       buyers / in_segment / (of_product / (SELECT count(DISTINCT customer_id) FROM sold)) AS lift
FROM cells
JOIN (SELECT micro_segment, count(DISTINCT customer_id) AS in_segment FROM sold GROUP BY ALL) USING (micro_segment)
JOIN (SELECT product_id, count(DISTINCT customer_id) AS of_product FROM sold GROUP BY ALL) USING (product_id)
QUALIFY place <= 20
