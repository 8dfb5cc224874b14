-- uses: basket_items
WITH RECURSIVE whole AS (SELECT count(DISTINCT basket) AS n FROM basket_items),
holders(basket, itemset) AS (
    SELECT DISTINCT basket, []::BIGINT[] FROM basket_items
    UNION ALL
    SELECT basket, list_append(itemset, item)
    FROM holders JOIN basket_items USING (basket)
    WHERE len(itemset) = 0 OR item > itemset[-1]
    QUALIFY count(*) OVER (PARTITION BY itemset, item)
        >= (SELECT greatest(10, n / 1000) FROM whole)
)
SELECT array_to_string(itemset, ',') AS product_ids, len(itemset)::INT AS set_size,
       count(*) AS pedidos, count(*) / (SELECT n FROM whole) AS support
FROM holders WHERE len(itemset) > 0 GROUP BY itemset
