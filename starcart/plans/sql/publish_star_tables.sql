-- uses: dim_calendar, fact_sales
SELECT 'dim_produtos' AS table_name, count(*) AS row_count FROM raw_products
UNION ALL SELECT 'dim_clientes', count(*) FROM raw_users
UNION ALL SELECT 'dim_calendario', count(*) FROM dim_calendar
UNION ALL SELECT 'fato_vendas', count(*) FROM fact_sales
