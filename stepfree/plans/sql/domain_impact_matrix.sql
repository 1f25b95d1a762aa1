SELECT *, 100 * serious / nullif(total, 0) AS pct_serious, 100 * minor / nullif(total, 0) AS pct_minor
FROM (
    SELECT domain AS domain_category,
        coalesce(sum(violation_count) FILTER (violation_impact = 'minor'), 0)::BIGINT AS minor,
        coalesce(sum(violation_count) FILTER (violation_impact = 'moderate'), 0)::BIGINT AS moderate,
        coalesce(sum(violation_count) FILTER (violation_impact = 'serious'), 0)::BIGINT AS serious,
        coalesce(sum(violation_count) FILTER (violation_impact = 'critical'), 0)::BIGINT AS critical,
        coalesce(sum(violation_count), 0)::BIGINT AS total
    FROM findings
    WHERE domain IS NOT NULL AND violation_impact IS NOT NULL
    GROUP BY domain
)
