SELECT * FROM violations WHERE violation_category IS NULL
