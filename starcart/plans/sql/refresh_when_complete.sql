-- uses: judged_responses
WITH responses AS (
    SELECT judged.*, fetchedAt
    FROM judged_responses AS judged JOIN api_responses USING (response_id)
    WHERE judged.endpoint IN ('products', 'users', 'carts')
),
tries AS (SELECT DISTINCT max(fetchedAt) AS tried_at FROM responses GROUP BY endpoint),
pages AS (
    SELECT tried_at, endpoint, arg_min(records, response_id) FILTER (records IS NOT NULL) AS records
    FROM tries JOIN responses ON fetchedAt <= tried_at
    GROUP BY tried_at, endpoint, page_id
),
carts AS (SELECT tried_at, unnest(records) AS cart FROM pages WHERE endpoint = 'carts'),
entries AS (SELECT tried_at, unnest(json_extract(cart, '$.products[*]')) AS entry FROM carts),
priced AS (
    SELECT tried_at, TRY_CAST((entry -> 'discountPercentage')::VARCHAR AS DOUBLE) AS pct,
           round_even(TRY_CAST((entry -> 'price')::VARCHAR AS DOUBLE)
                      * TRY_CAST((entry -> 'quantity')::VARCHAR AS BIGINT) * 100, 0) / 100 AS g
    FROM entries
),
sales AS (
    SELECT tried_at, count(*) AS line_count,
           sum(TRY_CAST(round(g * 100) - round_even(g * pct / 100 * 100, 0) AS BIGINT)) AS cents
    FROM priced GROUP BY tried_at
),
arrivals AS (
    SELECT tried_at,
           count(*) FILTER (records IS NULL) AS missing_pages,
           sum(len(records)) FILTER (endpoint = 'products')::BIGINT AS products,
           sum(len(records)) FILTER (endpoint = 'users')::BIGINT AS users,
           sum(len(records)) FILTER (endpoint = 'carts') AS carts
    FROM pages GROUP BY tried_at
)
SELECT tried_at,
       concat_ws(',', if(products IS NULL, 'products', NULL), if(users IS NULL, 'users', NULL),
                 if(carts IS NULL, 'carts', NULL)) AS missing_collections,
       missing_pages,
       missing_collections = '' AS published,
       if(published, products, NULL) AS dim_produtos,
       if(published, users, NULL) AS dim_clientes,
       if(published, coalesce(line_count, 0), NULL) AS fato_vendas,
       if(published, coalesce(cents, 0) / 100, NULL) AS faturamento
FROM arrivals LEFT JOIN sales USING (tried_at)
