-- Sales, once per region of their customer.
-- uses: sales, customer_regions
SELECT * FROM sales JOIN customer_regions USING (customer_id)
