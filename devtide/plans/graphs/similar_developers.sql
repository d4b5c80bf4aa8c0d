-- Every pair of developers that shares at least half of its repositories.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
entries AS (
    SELECT id AS profile_id, unnest(commit_list) AS entry FROM profiles
),
works AS (
    SELECT DISTINCT profile_id, entry.repo_id FROM entries WHERE entry.repo_id IS NOT NULL
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY profile_id) AS size FROM works QUALIFY size >= 3
)
SELECT a.profile_id AS id_a, b.profile_id AS id_b, count(*) AS shared_repos,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.repo_id = b.repo_id AND a.profile_id < b.profile_id
GROUP BY id_a, id_b, a.size, b.size HAVING jaccard >= 0.5
