-- uses: archived_records
SELECT TRY_CAST(f[1] AS DATE) AS data, TRY_CAST(f[2] AS INT) AS ano, TRY_CAST(f[3] AS INT) AS mes,
       f[4] AS nome_mes, f[5] AS ano_mes, TRY_CAST(f[6] AS INT) AS trimestre,
       TRY_CAST(f[7] AS INT) AS dia_semana, f[8] AS nome_dia,
       TRY_CAST(f[9] AS BOOLEAN) AS fim_de_semana
FROM archived_records WHERE table_name = 'dim_calendario'
