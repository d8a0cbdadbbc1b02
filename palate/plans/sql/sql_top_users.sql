-- Ten users with the largest numeric review_count, nulls last, ties by user_id.
SELECT user_id, name, review_count FROM users
ORDER BY review_count DESC NULLS LAST, user_id ASC
LIMIT 10
