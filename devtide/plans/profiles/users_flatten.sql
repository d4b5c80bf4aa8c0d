-- Each profile with its four lists as text.
SELECT * REPLACE (
    CASE WHEN follower_list IS NOT NULL
         THEN coalesce(list_aggregate(follower_list, 'string_agg', ';'), '') END AS follower_list,
    CASE WHEN following_list IS NOT NULL
         THEN coalesce(list_aggregate(following_list, 'string_agg', ';'), '') END AS following_list,
    CASE WHEN commit_list IS NOT NULL
         THEN coalesce(list_aggregate([';' || c.committer_id FOR c IN commit_list], 'string_agg', ''), '')
    END AS commit_list,
    CASE WHEN repo_list IS NOT NULL
         THEN coalesce(list_aggregate([';' || r.owner_id FOR r IN repo_list], 'string_agg', ''), '')
    END AS repo_list
)
FROM dev_profiles
