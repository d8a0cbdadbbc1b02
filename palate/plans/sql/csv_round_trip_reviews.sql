-- The feed itself; empty strings may come back from CSV as null.
SELECT review_id, nullif(user_id, '') AS user_id, nullif(business_id, '') AS business_id,
       nullif(stars, '') AS stars, useful, nullif(text, '') AS text, date, ingested_at
FROM reviews
