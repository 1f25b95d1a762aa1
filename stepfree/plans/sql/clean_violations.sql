SELECT id, web_url_id, web_url, domain AS domain_category, scrape_status, html_file_name,
    html_file_path, violation_name, violation_description, violation_description_url,
    affected_html_elements, category AS violation_category, violation_impact,
    score AS violation_score, violation_count, wcag_reference, supplementary_information,
    scraped_at, coalesce(score >= 4, false) AS high_severity
FROM findings
