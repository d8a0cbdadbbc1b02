-- Per user over current reviews: count, positive count, mean valid rating, mean normalised words.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
rated AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v,
           len(list_filter(list_transform(regexp_extract_all(coalesce(text, ''), '\S+'),
                                          lambda t: lower(regexp_replace(t, '[^A-Za-z]', '', 'g'))),
                           lambda t: t <> '')) AS words
    FROM cur WHERE user_id IS NOT NULL
)
SELECT user_id, count(*)::BIGINT AS n_reviews, count(*) FILTER (WHERE v > 3)::BIGINT AS n_positive,
       round(avg(v) FILTER (WHERE v BETWEEN 1 AND 5), 6) AS mean_stars, round(avg(words), 6) AS mean_words
FROM rated GROUP BY user_id
