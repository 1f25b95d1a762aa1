WITH bars AS (
    SELECT *, printf('%.1f%%', round_even(1000 * count / all_rows, 0) / 10) AS share,
        list_position(['minor', 'moderate', 'serious', 'critical'], value) AS level
    FROM frequencies
)
SELECT 'top_violations' AS chart, rank AS position, value AS label, count,
    count::VARCHAR AS annotation
FROM bars WHERE summary = 'top_violations'
UNION ALL
SELECT 'categories', rank, value, count, share FROM bars WHERE summary = 'category_breakdown'
UNION ALL
SELECT 'impact', row_number() OVER (ORDER BY level)::INT, value, count, share
FROM bars WHERE summary = 'impact_breakdown' AND level > 0
