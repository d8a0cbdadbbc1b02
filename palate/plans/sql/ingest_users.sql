-- Users with friends and elite years parsed into lists.
WITH parsed AS (
    SELECT user_id, name, review_count,
           CASE WHEN trim(friends) = 'None' THEN []::VARCHAR[]
                ELSE list_filter(list_transform(string_split(friends, ','),
                                                lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')),
                                 lambda s: s <> '') END AS friend_ids,
           CASE WHEN trim(elite) = 'None' THEN []::INTEGER[]
                ELSE list_transform(list_filter(list_transform(string_split(elite, ','),
                                                lambda s: regexp_replace(s, '^\s+|\s+$', '', 'g')),
                                                lambda s: s <> ''),
                                    lambda s: TRY_CAST(s AS INTEGER)) END AS elite_years
    FROM users)
SELECT user_id, name, review_count, friend_ids, len(friend_ids)::INTEGER AS n_friends, elite_years
FROM parsed
