SELECT host, label AS violation_name,
    row_number() OVER (PARTITION BY host ORDER BY pages DESC, total_violations DESC, label)::INT
        AS rank,
    pages, total_violations
FROM (
    SELECT host, label, count(DISTINCT web_url_id) AS pages,
        coalesce(sum(violation_count), 0)::BIGINT AS total_violations
    FROM findings
    WHERE succeeded AND severe AND host IS NOT NULL AND label IS NOT NULL
    GROUP BY host, label
)
QUALIFY rank <= 10
