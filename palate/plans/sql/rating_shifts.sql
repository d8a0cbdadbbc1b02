-- The split in time of each open restaurant's valid ratings with the lowest squared error, 10 ratings or more on each side.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
),
parsed AS (SELECT *, CASE WHEN regexp_full_match(regexp_replace(stars, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(regexp_replace(stars, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS v FROM cur),
rated AS (
    SELECT business_id, date, v FROM parsed
    WHERE user_id IS NOT NULL AND v BETWEEN 1 AND 5 AND date IS NOT NULL
      AND business_id IN (SELECT business_id FROM businesses WHERE is_open = 1 AND contains(categories, 'Restaurant'))
),
splits AS (
    SELECT m.business_id, m.date AS since,
           count(*) FILTER (r.date < m.date) AS n_before, avg(v) FILTER (r.date < m.date) AS mean_before,
           count(*) FILTER (r.date >= m.date) AS n_after, avg(v) FILTER (r.date >= m.date) AS mean_after,
           count(*) * var_pop(v) AS whole,
           n_before * var_pop(v) FILTER (r.date < m.date) + n_after * var_pop(v) FILTER (r.date >= m.date) AS error
    FROM (SELECT DISTINCT business_id, date FROM rated) m JOIN rated r USING (business_id)
    GROUP BY m.business_id, m.date
)
SELECT business_id, since, n_before, mean_before, n_after, mean_after,
       CASE WHEN whole > 0 THEN round(1 - error / whole, 6) ELSE 0 END AS explained
FROM splits WHERE n_before >= 10 AND n_after >= 10
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY round(error, 6), since) = 1
