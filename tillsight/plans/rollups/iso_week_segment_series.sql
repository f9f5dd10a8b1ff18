-- uses: sales
WITH weekly AS (
    SELECT *, date_trunc('week', order_date)::DATE AS monday FROM sales
), calendar AS (
    SELECT trait_segment,
           unnest(generate_series((SELECT min(monday) FROM weekly), (SELECT max(monday) FROM weekly),
                                  INTERVAL 7 DAY))::DATE AS week_start
    FROM (SELECT DISTINCT trait_segment FROM sales)
)
SELECT c.trait_segment, week_start, isoyear(week_start) AS iso_year, weekofyear(week_start) AS iso_week,
       coalesce(sum(amount) FILTER (monday = week_start), 0)::DECIMAL(28, 2) AS revenue,
       count(DISTINCT customer_id) FILTER (monday = week_start) AS customers,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue_13w,
       count(DISTINCT customer_id) AS customers_13w
FROM calendar c
LEFT JOIN weekly w ON w.trait_segment = c.trait_segment AND monday BETWEEN week_start - 84 AND week_start
GROUP BY c.trait_segment, week_start
