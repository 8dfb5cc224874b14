-- uses: judged_responses
SELECT endpoint,
       CASE WHEN is_chosen THEN 'loaded' WHEN records IS NOT NULL THEN 'superseded'
            WHEN status = 200 THEN 'malformed' ELSE 'failed' END AS outcome,
       count(*) AS responses, count(DISTINCT page_id) AS page_count,
       coalesce(sum(len(records)), 0)::BIGINT AS record_count
FROM judged_responses GROUP BY ALL
