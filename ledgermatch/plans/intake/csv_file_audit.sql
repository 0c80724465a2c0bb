WITH files AS (
    SELECT file_kind, file_name, header_state, count(accepted) AS data_lines,
           count(*) FILTER (NOT accepted) AS rejected_lines,
           list(line_no || ':' || line_text ORDER BY line_no) AS content
    FROM ${screened_csv_lines}
    GROUP BY file_kind, file_name, header_state
)
SELECT * EXCLUDE (content), nullif(min(file_name) OVER (PARTITION BY file_kind, content), file_name) AS copy_of
FROM files
