-- Every response with its records, null if it is unusable, and whether it counts for its page.
WITH parsed AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '/' || endpoint) AS payload
    FROM api_responses
),
usable AS (
    SELECT *, CASE WHEN status = 200 AND endpoint IN ('products', 'users', 'carts')
                    AND json_type(payload) = 'ARRAY' THEN json_extract(payload, '$[*]') END
              AS records
    FROM parsed
)
SELECT response_id, endpoint, page_id, status, records,
       response_id = min(response_id) FILTER (records IS NOT NULL)
                     OVER (PARTITION BY endpoint, page_id) AS is_chosen
FROM usable
