SELECT assumption, row_number() OVER (ORDER BY sum(count) DESC, assumption)::INT AS rank,
    sum(count)::BIGINT AS count
FROM top_types JOIN rule_assumptions USING (violation_name)
GROUP BY assumption
