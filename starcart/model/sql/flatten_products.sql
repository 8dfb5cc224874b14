SELECT id AS produto_id, title AS titulo, description, category AS categoria, brand AS marca,
       price AS preco, discountPercentage AS desconto_pct, rating AS avaliacao, stock AS estoque,
       availabilityStatus AS status_estoque, dimensions.width AS dimensions_width,
       dimensions.height AS dimensions_height, dimensions.depth AS dimensions_depth
FROM raw_products
