-- Open businesses per category label; each business is its row with the lowest name,
-- labels split at ';', trimmed, empty ones dropped, counted once per business.
WITH one AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id
                               ORDER BY name NULLS FIRST, city NULLS FIRST,
                                        is_open NULLS FIRST, categories NULLS FIRST) = 1
),
labels AS (
    SELECT business_id,
           unnest(list_distinct(list_filter(
               list_transform(string_split(categories, ';'),
                              lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')),
               lambda s: s <> ''))) AS category
    FROM one WHERE is_open = 1 AND categories IS NOT NULL
)
SELECT category, count(*)::BIGINT AS n FROM labels GROUP BY category
