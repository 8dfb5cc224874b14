-- uses: sales_lines, orphan_customer_keys, orphan_product_keys
SELECT count(*) FILTER (quantidade <= 0) AS bad_quantity,
       count(*) FILTER (preco_unit < 0) AS bad_price,
       (SELECT count(*) FROM orphan_customer_keys) AS orphan_customers,
       (SELECT count(*) FROM orphan_product_keys) AS orphan_products
FROM sales_lines
