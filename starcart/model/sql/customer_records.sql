-- The users (no update_id) and their distinct updates as customer dimension rows.
WITH records AS (
    SELECT * FROM raw_users
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT ON (update_id) * FROM user_updates)
)
SELECT id AS cliente_id,
       regexp_replace(concat(firstName, ' ', lastName),
                      '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS nome_completo,
       CASE WHEN regexp_full_match(age, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                 AND isfinite(TRY_CAST(age AS DOUBLE)) THEN TRY_CAST(age AS DOUBLE) END AS idade,
       CASE WHEN idade IS NULL THEN 'Desconhecida' WHEN idade < 25 THEN '18-24'
            WHEN idade < 35 THEN '25-34' WHEN idade < 45 THEN '35-44'
            WHEN idade < 55 THEN '45-54' ELSE '55+' END AS faixa_etaria,
       gender AS genero, address.city AS cidade, address.state AS estado, address.country AS pais,
       company.name AS empresa, company.department AS departamento, company.title AS cargo,
       update_id, changedAt
FROM records
