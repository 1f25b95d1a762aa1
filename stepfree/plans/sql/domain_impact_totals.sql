SELECT domain AS domain_category, violation_impact,
    coalesce(sum(violation_count), 0)::BIGINT AS total_violations
FROM findings
WHERE domain IS NOT NULL AND violation_impact IS NOT NULL
GROUP BY domain, violation_impact
