-- uses: fact_sales
SELECT * EXCLUDE (data_pedido) FROM fact_sales
