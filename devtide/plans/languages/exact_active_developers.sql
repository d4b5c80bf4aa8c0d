-- Distinct authors per language in each month, and in the twelve months that end with it.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
entries AS (
    SELECT id AS profile_id, unnest(commit_list) AS entry FROM profiles
),
languages AS (
    SELECT repo.id AS repo_id, min(repo.language) AS language FROM repos GROUP BY ALL
),
activity AS (
    SELECT DISTINCT language, entry.author_id,
           date_trunc('month', try_cast(regexp_extract(entry.commit_at, '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS month
    FROM entries JOIN languages ON entry.repo_id = repo_id
    WHERE language IS NOT NULL AND entry.author_id IS NOT NULL AND year(month) > 0
)
SELECT m.language, m.month AS month_start, count(DISTINCT author_id) FILTER (a.month = m.month) AS month_authors,
       count(DISTINCT author_id) AS year_authors
FROM (SELECT DISTINCT language, month FROM activity) m
JOIN activity a ON a.language = m.language AND a.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY ALL
