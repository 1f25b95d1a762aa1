SELECT domain AS domain_category,
    row_number() OVER (ORDER BY coalesce(sum(harm), 0) DESC, domain)::INT AS rank,
    coalesce(sum(violation_count), 0)::BIGINT AS total_violations,
    avg(score) AS avg_violation_score,
    coalesce(sum(harm), 0) AS total_harm
FROM (
    SELECT *, violation_count * score
        * CASE violation_impact WHEN 'minor' THEN 1 WHEN 'moderate' THEN 2 WHEN 'serious' THEN 3 END
        AS harm
    FROM findings
)
WHERE domain IS NOT NULL
GROUP BY domain
