-- uses: archived_files, scan_star_csv
SELECT table_name, count(*) FILTER (accepted) AS files_loaded,
       count(*) FILTER (NOT accepted) AS files_rejected,
       row_count AS rows_loaded, empty_fields AS null_fields
FROM archived_files JOIN scan_star_csv USING (table_name)
GROUP BY ALL
