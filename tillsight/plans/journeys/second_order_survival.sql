-- uses: order_days
WITH waits AS (
    SELECT year(order_day) AS cohort_year, next_day IS NOT NULL AS came_back,
           coalesce(next_day, (SELECT max(order_day) FROM order_days)) - order_day AS waited
    FROM order_days
    WHERE visit_no = 1
), steps AS (
    SELECT cohort_year, wait_days, count(*) AS at_risk, count(*) FILTER (came_back AND waited = wait_days) AS returned
    FROM (SELECT DISTINCT cohort_year, waited AS wait_days FROM waits WHERE came_back)
    JOIN waits USING (cohort_year)
    WHERE waited >= wait_days
    GROUP BY ALL
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY cohort_year ORDER BY wait_days) AS still_oneoff
FROM steps
