SELECT domain AS domain_category, criterion, count(*) AS row_count,
    count(DISTINCT web_url_id) AS pages, coalesce(sum(violation_count), 0)::BIGINT AS total_violations
FROM (
    SELECT *, unnest(list_distinct([
        regexp_replace(item, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
        FOR item IN string_split(wcag_reference, ',')
    ])) AS criterion
    FROM findings
)
WHERE domain IS NOT NULL AND criterion <> ''
GROUP BY domain, criterion
