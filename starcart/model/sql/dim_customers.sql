-- uses: customer_records
SELECT * EXCLUDE (update_id, changedAt) FROM customer_records WHERE update_id IS NULL
