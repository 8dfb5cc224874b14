-- uses: orphan_keys, customer_records
SELECT missing_id AS cliente_id, update_id IS NOT NULL AS resolved, pedidos,
       c.* EXCLUDE (cliente_id, update_id, changedAt) REPLACE (
           coalesce(nome_completo, '') AS nome_completo,
           coalesce(faixa_etaria, 'Desconhecida') AS faixa_etaria
       )
FROM orphan_keys LEFT JOIN customer_records c ON c.cliente_id = missing_id
WHERE dimension = 'customer'
QUALIFY row_number() OVER (PARTITION BY missing_id ORDER BY changedAt DESC, update_id DESC) = 1
