-- uses: judged_responses
SELECT response_id, generate_subscripts(records, 1)::INT AS record_no, endpoint, page_id,
       unnest(records) AS item
FROM judged_responses WHERE is_chosen
