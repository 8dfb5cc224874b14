-- uses: all_priced_lines
SELECT * FROM all_priced_lines WHERE event_id IS NOT NULL
