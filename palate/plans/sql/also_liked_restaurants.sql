-- Per open restaurant the five others with the most similar sets of users who liked them.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
restaurants AS (
    SELECT business_id, min(name) AS name FROM businesses
    WHERE is_open = 1 AND contains(categories, 'Restaurant') AND business_id IS NOT NULL GROUP BY business_id
),
likes AS (
    SELECT DISTINCT user_id, business_id FROM cur
    WHERE user_id IS NOT NULL AND business_id IN (SELECT business_id FROM restaurants)
      AND (CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END) > 3
),
sizes AS (SELECT business_id, count(*) AS n FROM likes GROUP BY business_id),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared
    FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id HAVING count(*) >= 2
),
scored AS (
    SELECT p.business_id, other_id, shared, round(shared / sqrt(s.n * o.n), 6) AS score
    FROM pairs p JOIN sizes s ON s.business_id = p.business_id JOIN sizes o ON o.business_id = p.other_id
)
SELECT business_id, (row_number() OVER (PARTITION BY business_id ORDER BY score DESC, other_id))::INTEGER AS rank,
       other_id, shared::BIGINT AS shared, score
FROM scored QUALIFY rank <= 5
