-- uses: dim_products
SELECT produto_id, preco, faixa_preco FROM dim_products
