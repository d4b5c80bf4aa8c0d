-- Commits, authors and repositories per month and language.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
entries AS (
    SELECT id AS profile_id, unnest(commit_list) AS entry FROM profiles
),
commits AS (
    SELECT DISTINCT entry.repo_id, entry.author_id, entry.commit_at, entry.message FROM entries
),
languages AS (
    SELECT repo.id AS repo_id, min(repo.language) AS language FROM repos GROUP BY ALL
)
SELECT date_trunc('month', try_cast(regexp_extract(commit_at, '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS month_start,
       language, count(*) AS commits, count(DISTINCT author_id) AS authors, count(DISTINCT repo_id) AS repos
FROM commits LEFT JOIN languages USING (repo_id) WHERE year(month_start) > 0 GROUP BY ALL
