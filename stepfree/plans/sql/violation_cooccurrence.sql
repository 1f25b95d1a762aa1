WITH counted AS (SELECT *, count(*) OVER (PARTITION BY label) AS pages FROM page_types)
SELECT a.label AS name_a, b.label AS name_b, count(*) AS pages_both, a.pages AS pages_a,
    b.pages AS pages_b,
    count(*) * (SELECT count(DISTINCT web_url_id) FROM page_types) / (a.pages * b.pages) AS lift
FROM counted AS a JOIN counted AS b ON a.web_url_id = b.web_url_id AND a.label < b.label
WHERE a.pages >= 3 AND b.pages >= 3
GROUP BY a.label, b.label, a.pages, b.pages
HAVING count(*) >= 3
