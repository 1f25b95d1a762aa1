SELECT disability_group, row_number() OVER (ORDER BY count DESC, disability_group)::INT AS rank,
    count, survey_category, affected_population, population_percentage,
    100 * count / sum(count) OVER () AS violation_percentage
FROM group_totals
