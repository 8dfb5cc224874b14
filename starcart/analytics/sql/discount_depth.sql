-- uses: sales_lines
SELECT category AS categoria, coalesce(brand, 'Sem marca') AS marca, count(*) AS line_count,
       sum(gross_cents) / 100 AS valor_bruto, sum(gross_cents - cents) / 100 AS valor_desconto,
       sum(cents) / 100 AS faturamento,
       100 * sum(gross_cents - cents) / nullif(sum(gross_cents), 0) AS effective_pct,
       count(*) FILTER (desconto_pct > discountPercentage) AS above_catalog_lines
FROM sales_lines JOIN raw_products ON id = produto_id
WHERE cents IS NOT NULL
GROUP BY ALL
