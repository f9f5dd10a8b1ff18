-- uses: rfm_metrics, population_stats
WITH worth AS (
    SELECT customer_id, spend_per_order,
           spend_per_order / customers AS purchase_value,
           purchase_value * orders_per_customer AS customer_value,
           customer_value * (last_year - first_year) / 2 AS lifetime_value
    FROM rfm_metrics, population_stats
)
SELECT *,
       coalesce((purchase_value - avg(purchase_value) OVER ())
                / nullif(stddev_pop(purchase_value) OVER (), 0), 0) AS purchase_z,
       coalesce((customer_value - avg(customer_value) OVER ())
                / nullif(stddev_pop(customer_value) OVER (), 0), 0) AS customer_z,
       coalesce((lifetime_value - avg(lifetime_value) OVER ())
                / nullif(stddev_pop(lifetime_value) OVER (), 0), 0) AS lifetime_z
FROM worth
