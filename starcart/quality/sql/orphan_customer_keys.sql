-- uses: orphan_keys
SELECT missing_id AS cliente_id FROM orphan_keys WHERE dimension = 'customer'
