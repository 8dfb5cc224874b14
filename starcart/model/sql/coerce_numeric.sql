-- uses: dim_products, dim_customers
SELECT 'price' AS field, id, price AS raw_text, preco AS number
FROM raw_products JOIN dim_products ON produto_id = id
UNION ALL
SELECT 'age', id, age, idade FROM raw_users JOIN dim_customers ON cliente_id = id
