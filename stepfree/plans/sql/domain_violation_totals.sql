SELECT domain AS domain_category,
    row_number() OVER (ORDER BY coalesce(sum(violation_count), 0) DESC, domain)::INT AS rank,
    coalesce(sum(violation_count), 0)::BIGINT AS total_violations,
    avg(violation_count) AS mean_violations,
    count(*) FILTER (score >= 4) AS high_severity_rows
FROM findings
WHERE domain IS NOT NULL
GROUP BY domain
