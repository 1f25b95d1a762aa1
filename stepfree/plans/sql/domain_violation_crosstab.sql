WITH kept AS (
    SELECT domain, violation_name
    FROM findings
    WHERE domain IS NOT NULL AND violation_name IN (
        SELECT value FROM frequencies WHERE summary = 'top_violations' AND rank <= 15
    )
),
cells AS (
    SELECT domain, unnest((SELECT list(DISTINCT violation_name) FROM kept)) AS violation_name
    FROM (SELECT DISTINCT domain FROM kept)
)
SELECT cells.domain AS domain_category, cells.violation_name, count(kept.domain) AS count
FROM cells LEFT JOIN kept USING (domain, violation_name)
GROUP BY ALL
