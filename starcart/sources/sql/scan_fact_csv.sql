-- uses: archived_records
SELECT TRY_CAST(f[1] AS BIGINT) AS pedido_id, TRY_CAST(f[2] AS DATE) AS data_pedido,
       TRY_CAST(f[3] AS BIGINT) AS cliente_id, TRY_CAST(f[4] AS BIGINT) AS produto_id,
       TRY_CAST(f[5] AS BIGINT) AS quantidade, TRY_CAST(f[6] AS DOUBLE) AS preco_unit,
       TRY_CAST(f[7] AS DOUBLE) AS desconto_pct, TRY_CAST(f[8] AS DOUBLE) + 0 AS valor_bruto,
       TRY_CAST(f[9] AS DOUBLE) + 0 AS valor_desconto,
       TRY_CAST(f[10] AS DOUBLE) + 0 AS valor_liquido
FROM archived_records WHERE table_name = 'fato_vendas'
