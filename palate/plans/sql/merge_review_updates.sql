-- One row per review_id: the version with the latest ingested_at.
WITH cur AS (
    SELECT * FROM reviews
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC) = 1
)
SELECT review_id, user_id, business_id, stars, useful, text, date, ingested_at FROM cur
