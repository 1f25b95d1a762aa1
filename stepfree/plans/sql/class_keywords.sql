SELECT label AS violation_name,
    row_number() OVER (PARTITION BY label ORDER BY round(mean_weight, 9) DESC, term)::INT AS rank,
    term, mean_weight
FROM (
    SELECT label, term, sum(weight * copies) / label_rows AS mean_weight
    FROM training_weights
    JOIN (SELECT label, count(*) AS label_rows FROM training_rows GROUP BY label) USING (label)
    GROUP BY label, term, label_rows
)
QUALIFY rank <= 10
