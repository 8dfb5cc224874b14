-- uses: orphan_keys
SELECT missing_id AS produto_id FROM orphan_keys WHERE dimension = 'product'
