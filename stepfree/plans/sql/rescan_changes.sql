WITH aged AS (
    SELECT web_url_id, label,
        dense_rank() OVER (PARTITION BY web_url_id ORDER BY scraped_at DESC) AS age
    FROM findings WHERE succeeded
)
SELECT label AS violation_name,
    count(*) FILTER (in_latest AND NOT in_earlier) AS new_pages,
    count(*) FILTER (in_earlier AND NOT in_latest) AS fixed_pages,
    count(*) FILTER (in_latest AND in_earlier) AS persisting_pages
FROM (
    SELECT web_url_id, label, bool_or(age = 1) AS in_latest, bool_or(age = 2) AS in_earlier
    FROM aged
    WHERE age <= 2 AND label IS NOT NULL
        AND web_url_id IN (SELECT web_url_id FROM aged WHERE age = 2)
    GROUP BY web_url_id, label
)
GROUP BY label
