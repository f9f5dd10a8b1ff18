-- uses: rfm_metrics
SELECT customer_id,
       if(frequency > 1 AND monetary > 300 * frequency AND product_range BETWEEN 2 AND 4, 'Yes', 'No')
           AS potential_flag,
       if(frequency > 1 AND monetary > 1000 * frequency AND product_range >= 5, 'Yes', 'No') AS enthusiast_flag,
       if(frequency = 1 AND monetary <= 300 AND product_range = 1, 'Yes', 'No') AS thrifty_flag,
       if(frequency = 1 AND monetary > 300 AND monetary <= 1000 AND product_range <= 4, 'Yes', 'No') AS core_flag,
       CASE 'Yes' WHEN potential_flag THEN 'Potential Enthusiasts'
                  WHEN enthusiast_flag THEN 'Enthusiasts'
                  WHEN thrifty_flag THEN 'Thrifty'
                  ELSE 'Core' END AS trait_segment,
       CASE trait_segment WHEN 'Enthusiasts' THEN 1 WHEN 'Thrifty' THEN 3 WHEN 'Core' THEN 4 ELSE 2 END::BIGINT
           AS segment_order
FROM rfm_metrics
