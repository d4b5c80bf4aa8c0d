-- Each counter against the length of its list.
WITH checks AS (
    SELECT 'followers' AS counter_name, followers AS stated, len(follower_list) AS listed FROM dev_profiles
    UNION ALL SELECT 'following', following, len(following_list) FROM dev_profiles
    UNION ALL SELECT 'commits', commits, len(commit_list) FROM dev_profiles
    UNION ALL SELECT 'public_repos', public_repos, len(repo_list) FROM dev_profiles
)
SELECT counter_name,
       CASE WHEN stated IS NULL THEN 'no_counter' WHEN listed IS NULL THEN 'no_list' WHEN listed = stated THEN 'equal'
            WHEN listed < stated THEN 'list_shorter' ELSE 'list_longer' END AS verdict,
       count(*) AS profile_rows, sum(abs(stated - listed))::BIGINT AS total_gap, max(abs(stated - listed)) AS max_gap
FROM checks GROUP BY ALL
