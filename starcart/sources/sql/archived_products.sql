-- uses: archived_records
SELECT TRY_CAST(f[1] AS BIGINT) AS produto_id, f[2] AS titulo, f[3] AS categoria, f[4] AS marca,
       TRY_CAST(f[5] AS DOUBLE) AS preco, f[6] AS faixa_preco,
       TRY_CAST(f[7] AS DOUBLE) AS avaliacao, TRY_CAST(f[8] AS BIGINT) AS estoque,
       f[9] AS status_estoque
FROM archived_records WHERE table_name = 'dim_produtos'
