WITH spelled AS (
    SELECT id, category, count(*) OVER (PARTITION BY category) AS uses,
           lower(trim(regexp_replace(category, '[\s\v\x85\pZ]+', ' ', 'g'))) AS plain
    FROM raw_products
)
SELECT id AS produto_id, category AS source_category,
       CASE WHEN plain <> '' THEN first_value(category) OVER w END AS categoria
FROM spelled
WINDOW w AS (PARTITION BY plain ORDER BY uses DESC, category)
