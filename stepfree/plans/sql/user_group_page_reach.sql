WITH scanned AS (SELECT * FROM findings WHERE scrape_status = 'scraped' AND domain IS NOT NULL)
SELECT domain AS domain_category, disability_group, count(DISTINCT web_url_id) AS affected_pages,
    scanned_pages, 100 * affected_pages / scanned_pages AS percentage
FROM scanned
JOIN group_items USING (violation_name)
JOIN (SELECT domain, count(DISTINCT web_url_id) AS scanned_pages FROM scanned GROUP BY domain)
    USING (domain)
WHERE disability_group IS NOT NULL AND violation_name <> ''
GROUP BY domain, disability_group, scanned_pages
