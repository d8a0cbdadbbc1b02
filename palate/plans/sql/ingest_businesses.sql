-- One typed row per business: the row with the lowest name, categories split.
WITH one AS (
    SELECT * FROM businesses WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id
                               ORDER BY name, city, is_open, categories) = 1
)
SELECT business_id, name, city, is_open,
       CASE WHEN categories IS NULL THEN []::VARCHAR[]
            ELSE list_filter(list_transform(string_split(categories, ';'),
                                            lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')),
                             lambda s: s <> '') END AS categories_list,
       coalesce(contains(categories, 'Restaurant'), false) AS is_restaurant
FROM one
