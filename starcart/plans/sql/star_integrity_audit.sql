-- uses: scan_fact_csv, scan_customer_csv, archived_products, archived_calendar
SELECT 'repeated_product' AS check_name, count(*) AS checked, count(*) FILTER (n > 1) AS failed
FROM (SELECT count(produto_id) AS n FROM archived_products GROUP BY produto_id HAVING n > 0)
UNION ALL
SELECT 'repeated_customer', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(cliente_id) AS n FROM scan_customer_csv GROUP BY cliente_id HAVING n > 0)
UNION ALL
SELECT 'repeated_date', count(*), count(*) FILTER (n > 1)
FROM (SELECT count(data) AS n FROM archived_calendar GROUP BY data HAVING n > 0)
UNION ALL
SELECT 'orphan_product', count(*),
       count(*) FILTER ((produto_id IN (SELECT produto_id FROM archived_products)) IS NOT TRUE)
FROM scan_fact_csv
UNION ALL
SELECT 'orphan_customer', count(*),
       count(*) FILTER ((cliente_id IN (SELECT cliente_id FROM scan_customer_csv)) IS NOT TRUE)
FROM scan_fact_csv
UNION ALL
SELECT 'orphan_date', count(*),
       count(*) FILTER ((data_pedido IN (SELECT data FROM archived_calendar)) IS NOT TRUE)
FROM scan_fact_csv
UNION ALL
SELECT 'unbalanced_amounts', count(valor_bruto + valor_desconto + valor_liquido),
       count(*) FILTER (
           round(valor_bruto * 100) <> round(valor_desconto * 100) + round(valor_liquido * 100)
       )
FROM scan_fact_csv
