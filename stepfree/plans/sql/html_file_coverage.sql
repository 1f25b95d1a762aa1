SELECT domain AS domain_category,
    count(*) FILTER (path IS NULL) AS rows_without_path,
    count(saved) AS rows_with_file,
    count(path) FILTER (saved IS NULL) AS rows_missing_file,
    count(DISTINCT saved) AS files_found,
    count(DISTINCT path) FILTER (saved IS NULL) AS files_missing
FROM findings LEFT JOIN (SELECT html_file_path AS saved FROM html_files) ON path = saved
WHERE domain IS NOT NULL
GROUP BY domain
