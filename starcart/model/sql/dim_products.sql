-- uses: product_records
SELECT * EXCLUDE (update_id, changedAt, deleted) FROM product_records WHERE update_id IS NULL
