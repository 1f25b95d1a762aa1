-- Intermediate tables that the statements in this folder share.
WITH findings AS (
    SELECT
        *,
        CASE domain_category
            WHEN 'Ecommerce' THEN 'E-commerce'
            WHEN 'TechnologyScienceResearch' THEN 'Technology Science and Research'
            ELSE domain_category
        END AS domain,
        coalesce(violation_category, 'Unknown') AS category,
        [
            nullif(regexp_replace(cell, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g'), '')
            FOR cell IN [
                violation_name, scrape_status, violation_impact, violation_score, html_file_path,
                affected_html_elements, supplementary_information, violation_description
            ]
        ] AS trimmed,
        trimmed[1] AS label,
        lower(trimmed[2]) IN ('scraped', 'success', 'successful', 'true', '1', 'yes') AS succeeded,
        lower(trimmed[3]) AS impact,
        CASE
            WHEN regexp_full_match(trimmed[4], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(trimmed[4] AS DOUBLE))
            THEN try_cast(trimmed[4] AS DOUBLE)
        END AS score,
        coalesce(impact IN ('critical', 'serious') OR score >= 4, false) AS severe,
        trimmed[5] AS path,
        concat_ws(' ', trimmed[6], trimmed[7], trimmed[8]) AS text,
        nullif(lower(regexp_extract(web_url, '://([^/:?#]*)', 1)), '') AS host
    FROM violations
),
training_rows AS (
    SELECT id, label, text, severe
    FROM findings
    WHERE succeeded AND label IS NOT NULL AND text <> ''
    QUALIFY count(*) OVER (PARTITION BY label) >= 3
),
training_terms AS (
    SELECT id, label, copies, term, count(*) AS uses
    FROM (
        SELECT id, label, copies,
            unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
        FROM (
            SELECT id, label, count(*) AS copies,
                regexp_extract_all(lower(text), '[\pL\pN_]{2,}') AS words
            FROM training_rows
            GROUP BY id, label, text
        )
    )
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, sum(uses * copies)::BIGINT AS occurrences, sum(copies)::BIGINT AS row_count,
        1 + ln((1 + (SELECT count(*) FROM training_rows)) / (1 + sum(copies))) AS idf
    FROM training_terms
    GROUP BY term
    HAVING sum(copies) >= 2
    ORDER BY occurrences DESC, term
    LIMIT 50000
),
training_weights AS (
    SELECT id, label, copies, term,
        uses * idf / sqrt(sum(pow(uses * idf, 2)) OVER (PARTITION BY id)) AS weight
    FROM training_terms JOIN vocabulary USING (term)
),
page_types AS (
    SELECT DISTINCT web_url_id, label FROM findings WHERE succeeded AND label IS NOT NULL
),
frequencies AS (
    SELECT summary, value, count(*) AS count,
        row_number() OVER (PARTITION BY summary ORDER BY count(*) DESC, value)::INT AS rank,
        sum(count(*)) OVER (PARTITION BY summary) AS all_rows
    FROM (
        SELECT 'top_violations' AS summary, violation_name AS value FROM findings
        UNION ALL SELECT 'category_breakdown', category FROM findings
        UNION ALL SELECT 'impact_breakdown', violation_impact FROM findings
    )
    WHERE value IS NOT NULL
    GROUP BY summary, value
    QUALIFY summary <> 'top_violations' OR rank <= 20
),
top_types AS (
    SELECT value AS violation_name, count FROM frequencies WHERE summary = 'top_violations'
),
group_items AS (
    SELECT disability_group,
        regexp_replace(item, '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g') AS violation_name
    FROM (
        SELECT affected_users AS disability_group, unnest(string_split(violations, ',')) AS item
        FROM user_groups
    )
),
estimates AS (
    SELECT
        disability_type,
        [
            regexp_replace(translate(cell, '%±,', ''), '^[\s\pZ\v\x85]+|[\s\pZ\v\x85]+$', '', 'g')
            FOR cell IN [
                estimate_pct, moe_pct, estimate_count, moe_count, base_population, sample_size
            ]
        ] AS bare,
        [try_cast(regexp_extract(cell, '^[+-]?[\d.]+([eE][+-]?\d+)?$') AS DOUBLE) FOR cell IN bare]
            AS decimals,
        [try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT) FOR cell IN bare] AS integers
    FROM survey_stats
),
listed_types AS (
    SELECT violation_name, group_items.disability_group, count, survey_category,
        coalesce(integers[3], 0) AS affected_population,
        coalesce(decimals[1], 0) AS population_percentage
    FROM (
        SELECT violation_name, count(*) AS count
        FROM violations
        WHERE scrape_status = 'scraped' AND violation_name IS NOT NULL
        GROUP BY violation_name
        ORDER BY count DESC, violation_name
        LIMIT 20
    )
    JOIN group_items USING (violation_name)
    LEFT JOIN group_categories USING (disability_group)
    LEFT JOIN estimates ON disability_type = survey_category
),
group_totals AS (
    SELECT disability_group, sum(count)::BIGINT AS count, survey_category, affected_population,
        population_percentage
    FROM listed_types
    WHERE disability_group IS NOT NULL
    GROUP BY ALL
)
