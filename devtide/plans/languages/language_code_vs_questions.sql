-- New repositories and new questions per language slug and month.
WITH profiles AS (
    SELECT * FROM dev_profiles WHERE id IS NOT NULL QUALIFY line_no = max(line_no) OVER (PARTITION BY id)
),
repos AS (
    SELECT id AS profile_id, unnest(repo_list) AS repo FROM profiles
),
posts AS (
    SELECT * FROM qa_posts QUALIFY seq = max(seq) OVER (PARTITION BY id)
),
code AS (
    SELECT replace(lower(repo.language), ' ', '-') AS slug, repo.created_at AS created, repo.id AS repo_id
    FROM repos WHERE repo.language <> ''
),
asked AS (
    SELECT unnest(string_split(lower(tags), '|')) AS slug, creation_date AS created, id AS question_id
    FROM posts WHERE post_type_id = 1
)
SELECT slug, date_trunc('month', try_cast(regexp_extract(created, '^\d{4}-\d\d-\d\d') AS DATE))::DATE AS month_start,
       count(DISTINCT repo_id) AS repos, count(DISTINCT question_id) AS questions
FROM (FROM code UNION ALL BY NAME FROM asked)
WHERE slug IN (SELECT slug FROM code) AND year(month_start) > 0
GROUP BY slug, month_start HAVING repos + questions > 0
