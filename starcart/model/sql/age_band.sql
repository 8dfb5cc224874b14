-- uses: dim_customers
SELECT cliente_id, idade, faixa_etaria FROM dim_customers
