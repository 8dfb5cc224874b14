-- uses: basket_items
WITH items AS (SELECT *, count(*) OVER (PARTITION BY item) AS baskets FROM basket_items)
SELECT a.item AS product_a, b.item AS product_b, count(*) AS pedidos,
       a.baskets AS orders_a, b.baskets AS orders_b,
       pedidos / orders_a AS confidence_ab, pedidos / orders_b AS confidence_ba,
       pedidos * (SELECT count(DISTINCT basket) FROM items) / (orders_a * orders_b) AS lift
FROM items a JOIN items b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.baskets, b.baskets HAVING count(*) >= 3
