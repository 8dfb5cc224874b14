-- uses: judged_responses
SELECT endpoint, page_id, count(*) AS attempts, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status = 200 AND records IS NULL) AS malformed, count(records) AS usable,
       min(response_id) FILTER (is_chosen) AS chosen_response_id,
       min(len(records)) FILTER (is_chosen) AS record_count, count(records) = 0 AS refetch
FROM judged_responses GROUP BY ALL
