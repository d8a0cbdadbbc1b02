-- Positive current reviews of users with exactly 100 of them.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
pos AS (SELECT * FROM cur WHERE (CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 3),
users AS (SELECT user_id FROM pos WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) BETWEEN 100 AND 100)
SELECT review_id, user_id, text FROM pos WHERE user_id IN (SELECT user_id FROM users)
