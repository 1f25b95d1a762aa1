SELECT column_name, value,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INT AS rank,
    count(*) AS count
FROM (
    SELECT 'scrape_status' AS column_name, scrape_status AS value FROM violations
    UNION ALL SELECT 'domain_category', domain_category FROM violations
)
WHERE value IS NOT NULL
GROUP BY column_name, value
