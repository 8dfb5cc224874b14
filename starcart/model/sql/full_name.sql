-- uses: dim_customers
SELECT id, firstName, lastName, nome_completo FROM raw_users JOIN dim_customers ON cliente_id = id
