WITH fields AS (
    SELECT 'raw_products' AS table_name, unnest(names) AS field, generate_subscripts(names, 1) AS i
    FROM (SELECT ['title', 'description', 'category', 'brand', 'price',
                  'availabilityStatus'] AS names)
    UNION ALL
    SELECT 'raw_users', unnest(names), generate_subscripts(names, 1)
    FROM (SELECT ['firstName', 'lastName', 'age', 'gender', 'email', 'phone',
                  'address.city', 'address.state', 'address.country',
                  'company.name', 'company.department', 'company.title'] AS names)
),
records AS (
    SELECT 'raw_products' AS table_name,
           [title, description, category, brand, price, availabilityStatus] AS cells
    FROM raw_products
    UNION ALL
    SELECT 'raw_users', [firstName, lastName, age, gender, email, phone,
                         address.city, address.state, address.country,
                         company.name, company.department, company.title]
    FROM raw_users
),
counts AS (
    SELECT table_name, field, cells[i] AS cell, count(cells) AS n
    FROM fields LEFT JOIN records USING (table_name) GROUP BY ALL
)
SELECT table_name, field, sum(n)::BIGINT AS row_count,
       sum(if(cell IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(cell = '', n, 0))::BIGINT AS empty_count,
       sum(if(regexp_matches(cell, '^[\s\v\x85\pZ]|[\s\v\x85\pZ]$'), n, 0))::BIGINT
           AS padded_count,
       count(cell) AS distinct_count, max(length(cell)) AS max_length,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       max(n) FILTER (cell IS NOT NULL) AS top_count
FROM counts GROUP BY ALL
