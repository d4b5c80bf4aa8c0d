-- The first ten users without their lists.
SELECT * EXCLUDE (follower_list, commit_list, following_list, repo_list) FROM dev_profiles ORDER BY line_no LIMIT 10
