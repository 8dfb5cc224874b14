-- uses: fact_sales, dim_products
SELECT f.*, p.* EXCLUDE (produto_id) FROM fact_sales f JOIN dim_products p USING (produto_id)
