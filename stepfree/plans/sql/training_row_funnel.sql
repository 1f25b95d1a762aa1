SELECT 'raw' AS stage, 1 AS stage_no, count(*) AS row_count, count(DISTINCT label) AS label_count
FROM findings
UNION ALL
SELECT 'status_ok', 2, count(*), count(DISTINCT label) FROM findings WHERE succeeded
UNION ALL
SELECT 'labelled', 3, count(label), count(DISTINCT label) FROM findings WHERE succeeded
UNION ALL
SELECT 'with_text', 4, count(label), count(DISTINCT label) FROM findings WHERE succeeded AND text <> ''
UNION ALL
SELECT 'frequent_label', 5, count(*), count(DISTINCT label) FROM training_rows
