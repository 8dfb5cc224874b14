-- The catalog (no update_id) and its distinct updates as product dimension rows.
WITH records AS (
    SELECT *, false AS deleted FROM raw_products
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT ON (update_id) * FROM product_updates)
)
SELECT id AS produto_id, title AS titulo, category AS categoria,
       coalesce(brand, 'Sem marca') AS marca,
       CASE WHEN regexp_full_match(price, '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
                 AND isfinite(TRY_CAST(price AS DOUBLE))
            THEN TRY_CAST(price AS DOUBLE) END AS preco,
       CASE WHEN preco IS NULL THEN 'Desconhecido' WHEN preco < 10 THEN 'Ate R$10'
            WHEN preco < 50 THEN 'R$10-50' WHEN preco < 200 THEN 'R$50-200'
            WHEN preco < 1000 THEN 'R$200-1000' ELSE 'Acima de R$1000' END AS faixa_preco,
       rating AS avaliacao, stock AS estoque, availabilityStatus AS status_estoque,
       update_id, changedAt, deleted
FROM records
