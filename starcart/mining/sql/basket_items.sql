SELECT DISTINCT id AS basket, entry.id AS item
FROM (SELECT id, unnest(products) AS entry FROM raw_carts)
WHERE entry.id IS NOT NULL
