SELECT domain AS domain_category, row_number() OVER (ORDER BY count(*) DESC, domain)::INT AS rank,
    count(*) AS critical_count
FROM findings
WHERE domain IS NOT NULL AND violation_impact = 'critical'
GROUP BY domain
