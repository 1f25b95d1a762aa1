SELECT domain AS domain_category, category AS violation_category,
    row_number() OVER (
        PARTITION BY domain ORDER BY coalesce(sum(violation_count), 0) DESC, category
    )::INT AS rank,
    coalesce(sum(violation_count), 0)::BIGINT AS total_count
FROM findings
WHERE domain IS NOT NULL
GROUP BY domain, category
QUALIFY rank <= 10
