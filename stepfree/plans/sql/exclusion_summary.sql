SELECT disability_group, count, round_even(10000 * count / sum(count) OVER (), 0) / 100 AS percentage,
    disability_group = 'All users (structural / technical)' AS is_structural
FROM group_totals
