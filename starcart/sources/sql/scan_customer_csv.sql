-- uses: archived_records
SELECT TRY_CAST(f[1] AS BIGINT) AS cliente_id, f[2] AS nome_completo,
       TRY_CAST(f[3] AS DOUBLE) AS idade, f[4] AS faixa_etaria, f[5] AS genero, f[6] AS cidade,
       f[7] AS estado, f[8] AS pais, f[9] AS empresa, f[10] AS departamento, f[11] AS cargo
FROM archived_records WHERE table_name = 'dim_clientes'
