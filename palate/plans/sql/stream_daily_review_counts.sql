-- Current reviews per written day.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT CAST(date AS DATE) AS day, count(*)::BIGINT AS n FROM cur GROUP BY day
