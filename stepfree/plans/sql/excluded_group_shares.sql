SELECT *, round_even(10000 * count / sum(count) OVER (), 0) / 100 AS percentage
FROM (
    SELECT disability_group, sum(count)::BIGINT AS count
    FROM (
        SELECT count, unnest(list_distinct(excluded_groups)) AS disability_group
        FROM top_types JOIN rule_assumptions USING (violation_name)
    )
    GROUP BY disability_group
)
