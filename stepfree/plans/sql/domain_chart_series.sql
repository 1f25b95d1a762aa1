WITH sums AS (
    SELECT domain AS label,
        coalesce(sum(violation_count), 0)::DOUBLE AS total_violations,
        (count(*) FILTER (score >= 4))::DOUBLE AS high_severity_rows,
        coalesce(sum(
            violation_count * score * list_position(['minor', 'moderate', 'serious'], violation_impact)
        ), 0) AS total_harm
    FROM findings
    WHERE domain IS NOT NULL
    GROUP BY domain
)
SELECT series AS chart, series,
    row_number() OVER (PARTITION BY series ORDER BY value DESC, label)::INT AS position, label, value
FROM sums UNPIVOT (value FOR series IN (total_violations, high_severity_rows, total_harm))
UNION ALL
SELECT 'impact_stack', series, row_number() OVER (PARTITION BY series ORDER BY domain)::INT, domain,
    coalesce(sum(violation_count) FILTER (violation_impact = series), 0)::DOUBLE
FROM (SELECT *, unnest(['minor', 'moderate', 'serious']) AS series FROM findings)
WHERE domain IS NOT NULL AND violation_impact IS NOT NULL
GROUP BY series, domain
