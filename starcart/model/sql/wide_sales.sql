-- uses: fact_sales, dim_products, dim_customers, dim_calendar
SELECT f.*, p.* EXCLUDE (produto_id), c.* EXCLUDE (cliente_id), d.* EXCLUDE (data)
FROM fact_sales f
LEFT JOIN dim_products p USING (produto_id)
LEFT JOIN dim_customers c USING (cliente_id)
LEFT JOIN dim_calendar d ON d.data = f.data_pedido
