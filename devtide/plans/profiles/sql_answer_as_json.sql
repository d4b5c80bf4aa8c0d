-- Users and their children by hirability and suspicion, as JSON rows.
SELECT json_object(
    'hirable', hirable, 'is_suspicious', is_suspicious, 'users', count(*),
    'repos', coalesce(sum(len(repo_list)), 0)::BIGINT, 'commits', coalesce(sum(len(commit_list)), 0)::BIGINT,
    'max_followers', max(followers)
)::VARCHAR AS json_row
FROM dev_profiles GROUP BY hirable, is_suspicious
