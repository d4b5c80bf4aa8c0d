-- One row per entry of each profile's repo_list.
WITH entries AS (
    SELECT line_no, id AS user_id, generate_subscripts(repo_list, 1) AS place, unnest(repo_list) AS entry
    FROM dev_profiles
)
SELECT line_no, user_id, (place - 1)::INTEGER AS pos, entry.* FROM entries
