SELECT disability_type, decimals[1] AS estimate_pct, decimals[2] AS moe_pct,
    integers[3] AS estimate_count, integers[4] AS moe_count, integers[5] AS base_population,
    integers[6] AS sample_size
FROM estimates
