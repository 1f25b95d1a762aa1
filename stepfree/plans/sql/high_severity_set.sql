WITH items AS (
    SELECT unnest(CASE WHEN json_valid(content) THEN json_extract(content, '$[*]') END) AS item
    FROM severity_lists
)
SELECT violation_name, bool_or(recorded) AS from_rows, bool_or(NOT recorded) AS from_lists
FROM (
    SELECT label AS violation_name, true AS recorded FROM findings WHERE severe
    UNION ALL
    SELECT regexp_replace(item ->> '$', '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), false
    FROM items WHERE json_type(item) = 'VARCHAR'
)
WHERE violation_name <> ''
GROUP BY violation_name
