SELECT project_id, widget_id, published_at,
       if(count(*) FILTER (active = 'Y') > 0
          OR row_number() OVER (PARTITION BY project_id, widget_id ORDER BY published_at DESC) <= 2,
          'live', 'archive') AS stored_in,
       count(*) AS row_count,
       count(DISTINCT customer_id) AS customers,
       sum(monetary)::DECIMAL(28, 2) AS monetary
FROM published_profiles
GROUP BY project_id, widget_id, published_at
