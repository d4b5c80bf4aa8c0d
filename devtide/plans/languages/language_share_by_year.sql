-- Each language's share of the year's new original repositories.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
originals AS (
    SELECT profile_id, repo.id AS repo_id, repo.language,
           year(try_cast(regexp_extract(repo.created_at, '^\d{4}-\d\d-\d\d') AS DATE))::INTEGER AS created_year
    FROM repos
    WHERE repo.id IS NOT NULL AND repo.language IS NOT NULL AND repo.fork IS NOT TRUE AND created_year > 0
),
counts AS (
    SELECT created_year, language, count(DISTINCT repo_id) AS repos, count(DISTINCT profile_id) AS developers
    FROM originals GROUP BY ALL
),
shares AS (
    SELECT *, repos / sum(repos) OVER (PARTITION BY created_year) AS repo_share FROM counts
)
SELECT s.*, p.repo_share AS previous_share,
       (rank() OVER (PARTITION BY s.created_year ORDER BY s.repos DESC))::INTEGER AS year_rank
FROM shares s LEFT JOIN shares p ON p.language = s.language AND p.created_year = s.created_year - 1
