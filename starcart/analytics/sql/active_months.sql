-- uses: sales_orders
SELECT cliente_id, month_start, sum(cents) AS cents,
       min(month_start) OVER (PARTITION BY cliente_id) AS first_month
FROM sales_orders WHERE cliente_id IS NOT NULL AND month_start IS NOT NULL
GROUP BY cliente_id, month_start
