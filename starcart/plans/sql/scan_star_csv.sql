-- uses: scan_fact_csv, scan_customer_csv, archived_products, archived_calendar
WITH widths(table_name, column_count) AS (VALUES
    ('dim_produtos', 9), ('dim_clientes', 11), ('dim_calendario', 9), ('fato_vendas', 10)
),
records AS (
    SELECT 'dim_produtos' AS table_name, [UNPACK(COLUMNS(*)::VARCHAR)] AS cells,
           concat(titulo, categoria, marca, faixa_preco, status_estoque) AS text, NULL AS net
    FROM archived_products
    UNION ALL
    SELECT 'dim_clientes', [UNPACK(COLUMNS(*)::VARCHAR)],
           concat(*COLUMNS(* EXCLUDE (cliente_id, idade))), NULL
    FROM scan_customer_csv
    UNION ALL
    SELECT 'dim_calendario', [UNPACK(COLUMNS(*)::VARCHAR)],
           concat(nome_mes, ano_mes, nome_dia), NULL
    FROM archived_calendar
    UNION ALL
    SELECT 'fato_vendas', [UNPACK(COLUMNS(*)::VARCHAR)], '', valor_liquido FROM scan_fact_csv
)
SELECT table_name, count(cells) AS row_count, column_count,
       coalesce(sum(len([c FOR c IN cells IF c IS NULL])), 0)::BIGINT AS empty_fields,
       coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
       CASE WHEN table_name NOT LIKE 'dim%' THEN coalesce(sum(round(net * 100)), 0) / 100 END
           AS faturamento
FROM widths LEFT JOIN records USING (table_name)
GROUP BY table_name, column_count
