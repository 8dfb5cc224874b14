-- uses: dim_products
SELECT id, brand, marca FROM raw_products JOIN dim_products ON produto_id = id
