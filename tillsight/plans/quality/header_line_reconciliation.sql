SELECT order_id,
       coalesce(h.n, 0) AS header_rows,
       coalesce(l.n, 0) AS line_rows,
       coalesce(h.total, 0)::DECIMAL(28, 2) AS header_total,
       coalesce(l.total, 0)::DECIMAL(28, 2) AS line_total,
       (header_total - line_total)::DECIMAL(28, 2) AS difference,
       CASE WHEN h.n IS NULL THEN 'no_header'
            WHEN l.n IS NULL THEN 'no_lines'
            WHEN h.n > 1 THEN 'repeated_header'
            WHEN difference <> 0 THEN 'amount_differs' END AS finding
FROM (SELECT order_id, count(*) AS n, sum(total) AS total FROM order_headers GROUP BY order_id) h
FULL JOIN (SELECT order_id, count(*) AS n, sum(total_computed) AS total FROM order_details GROUP BY order_id) l
    USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
