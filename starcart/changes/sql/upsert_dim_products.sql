-- uses: product_records
SELECT * EXCLUDE (update_id, changedAt, deleted) FROM product_records
WINDOW newest_first AS (PARTITION BY produto_id ORDER BY changedAt DESC NULLS LAST, update_id DESC)
QUALIFY row_number() OVER newest_first = 1 AND NOT deleted
