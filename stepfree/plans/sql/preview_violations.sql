(SELECT 'first' AS part, * FROM violations ORDER BY id LIMIT 5)
UNION ALL
(SELECT 'last', * FROM violations ORDER BY id DESC LIMIT 5)
