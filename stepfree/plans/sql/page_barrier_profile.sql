SELECT web_url_id, count(DISTINCT scraped_at) AS scans, max(scraped_at) AS last_scraped_at,
    count(DISTINCT label) AS violation_types,
    first(label ORDER BY label_rows DESC, label) AS top_violation,
    coalesce(sum(violation_count), 0)::BIGINT AS total_violations,
    arg_max(impact, list_position(['minor', 'moderate', 'serious', 'critical'], impact))
        AS worst_impact
FROM (
    SELECT *, count(label) OVER (PARTITION BY web_url_id, label) AS label_rows
    FROM findings WHERE succeeded
)
GROUP BY web_url_id
