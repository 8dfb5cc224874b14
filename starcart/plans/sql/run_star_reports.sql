-- uses: scan_fact_csv, scan_customer_csv, archived_products, archived_calendar
WITH sales AS (SELECT *, round(valor_liquido * 100)::BIGINT AS cents FROM scan_fact_csv),
months AS (
    SELECT ano_mes, sum(cents) AS own, sum(own) OVER recent AS added,
           nullif(count(own) OVER recent, 0) AS n
    FROM sales JOIN archived_calendar ON data = data_pedido GROUP BY ano_mes
    WINDOW recent AS (ORDER BY ano_mes NULLS FIRST ROWS 2 PRECEDING)
),
articles AS (
    SELECT produto_id, titulo, categoria, sum(cents) AS own, sum(quantidade) AS units
    FROM sales JOIN archived_products USING (produto_id) GROUP BY ALL
),
categories AS (
    SELECT categoria, sum(own) AS part, nullif(sum(part) OVER (), 0) AS whole
    FROM articles GROUP BY categoria
),
bands AS (
    SELECT faixa_etaria, sum(cents) AS own, count(DISTINCT pedido_id) AS n
    FROM sales JOIN scan_customer_csv USING (cliente_id) GROUP BY ALL
)
SELECT 'monthly_revenue' AS report, ano_mes AS label, NULL::VARCHAR AS detail,
       own / 100 AS amount, NULL::DOUBLE AS figure
FROM months
UNION ALL
SELECT 'top_products', titulo, categoria, own / 100, units
FROM (FROM articles ORDER BY own DESC NULLS LAST, produto_id, titulo NULLS FIRST LIMIT 10)
UNION ALL
SELECT 'category_share', categoria, NULL, part / 100,
       sign(part * whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 100
FROM categories
UNION ALL
SELECT 'product_rank_in_category', titulo, categoria, own / 100,
       rank() OVER (PARTITION BY categoria ORDER BY own DESC NULLS LAST)
FROM articles
UNION ALL
SELECT 'revenue_moving_avg', ano_mes, NULL, own / 100,
       sign(added) * ((2 * abs(added) + n) // (2 * n)) / 100
FROM months
UNION ALL
SELECT 'avg_ticket_by_age_band', faixa_etaria, NULL,
       sign(own) * ((2 * abs(own) + n) // (2 * nullif(n, 0))) / 100, n
FROM bands
UNION ALL
SELECT 'orphan_orders', pedido_id::VARCHAR, cliente_id::VARCHAR, sum(cents) / 100, NULL
FROM sales ANTI JOIN scan_customer_csv USING (cliente_id) GROUP BY pedido_id, cliente_id
