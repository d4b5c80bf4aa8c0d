-- The share of each language's commits in local office hours and at weekends.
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
),
timed AS (
    SELECT repo_id, isodow(try_cast(regexp_extract(commit_at, '^\d{4}-\d\d-\d\d') AS DATE)) AS day,
           try_cast(regexp_extract(commit_at, '^.{10}[T ](\d\d):', 1) AS INTEGER) AS hour
    FROM commits
)
SELECT language, count(*) AS commits, count(*) FILTER (day <= 5 AND hour BETWEEN 9 AND 17) / count(*) AS office_share,
       count(*) FILTER (day > 5) / count(*) AS weekend_share
FROM timed JOIN languages USING (repo_id)
WHERE language IS NOT NULL AND day IS NOT NULL AND hour < 24 GROUP BY language
