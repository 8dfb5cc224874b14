-- uses: dim_products, upsert_dim_products
SELECT produto_id,
       CASE WHEN o.produto_id IS NULL THEN 'added' WHEN n.produto_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',',
           if(o.titulo IS DISTINCT FROM n.titulo, 'titulo', NULL),
           if(o.categoria IS DISTINCT FROM n.categoria, 'categoria', NULL),
           if(o.marca IS DISTINCT FROM n.marca, 'marca', NULL),
           if(o.preco IS DISTINCT FROM n.preco, 'preco', NULL),
           if(o.faixa_preco IS DISTINCT FROM n.faixa_preco, 'faixa_preco', NULL),
           if(o.avaliacao IS DISTINCT FROM n.avaliacao, 'avaliacao', NULL),
           if(o.estoque IS DISTINCT FROM n.estoque, 'estoque', NULL),
           if(o.status_estoque IS DISTINCT FROM n.status_estoque, 'status_estoque', NULL)
       ) END AS changed_columns,
       o.preco AS old_preco, n.preco AS new_preco
FROM dim_products o FULL JOIN upsert_dim_products n USING (produto_id)
WHERE changed_columns IS DISTINCT FROM ''
