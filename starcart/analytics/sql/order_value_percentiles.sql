-- uses: sales_orders, dim_customers
SELECT faixa_etaria, count(*) AS pedidos, min(cents / 100) AS min_value,
       quantile_cont(cents / 100, 0.25) AS p25, quantile_cont(cents / 100, 0.5) AS p50,
       quantile_cont(cents / 100, 0.75) AS p75, quantile_cont(cents / 100, 0.99) AS p99,
       max(cents / 100) AS max_value
FROM sales_orders JOIN dim_customers USING (cliente_id)
GROUP BY ALL
