SELECT label AS violation_name, row_number() OVER (ORDER BY count(*) DESC, label)::INT AS rank,
    count(*) AS count
FROM training_rows
WHERE severe
GROUP BY label
